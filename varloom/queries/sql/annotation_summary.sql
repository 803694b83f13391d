WITH termed AS (
    SELECT *, list_distinct([term FOR term IN string_split(consequence, '&') IF term <> '']) AS terms FROM annotations
), labels AS (
    SELECT *, 'consequence' AS dimension, unnest(if(len(terms) > 0, terms, ['none'])) AS label FROM termed
    UNION ALL SELECT *, 'variant_class', CASE sign(length(alt) - length(ref))
        WHEN 1 THEN 'insertion' WHEN -1 THEN 'deletion' ELSE if(length(ref) = 1, 'SNV', 'substitution') END FROM termed
    UNION ALL SELECT *, 'biotype', coalesce(biotype, 'none') FROM termed
    UNION ALL SELECT *, 'contig', chrom FROM termed
    UNION ALL SELECT *, 'total', 'all' FROM termed
)
SELECT dimension, label, count(*) AS n_rows, count(DISTINCT (chrom, pos, ref, alt)) AS n_variants
FROM labels
GROUP BY ALL
