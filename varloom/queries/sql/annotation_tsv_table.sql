WITH cleaned AS (
    SELECT COLUMNS('^(pos|.*_af|cadd_phred|revel)$'),
           nullif(nullif(regexp_replace(
               COLUMNS(lambda name: NOT regexp_full_match(name, 'pos|.*_af|cadd_phred|revel')),
               '[\t\r\n]', ' ', 'g'), ''), '.')
    FROM annotations
)
SELECT * FROM annotations WHERE false UNION ALL BY NAME SELECT * FROM cleaned
