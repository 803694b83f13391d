WITH files AS (SELECT path, list(line ORDER BY line_no) AS lines FROM vcf_lines GROUP BY path),
described AS (
    SELECT path, lines,
           [l FOR l IN lines IF starts_with(l, '#CHROM')][1] AS columns_line,
           [l FOR l IN lines IF starts_with(l, '##INFO=<ID=CSQ,')][1] AS csq_line
    FROM files
)
SELECT path,
       coalesce(string_split(columns_line, chr(9))[10:], []) AS samples,
       [regexp_extract(l, 'ID=([^,>]*)', 1) FOR l IN lines IF starts_with(l, '##contig=<ID=')] AS contigs,
       [regexp_extract(l, 'ID=([^,>]*)', 1) || '=' || regexp_extract(l, ',Number=([^,>]*)', 1)
        FOR l IN lines IF regexp_matches(l, '^##INFO=<ID=[^,>]*,Number=')] AS info_numbers,
       coalesce(string_split(regexp_extract_all(csq_line, 'Format: ([^"]*)"', 1)[1], '|'), []) AS csq_fields,
       columns_line IS NOT NULL AS has_columns,
       len([l FOR l IN lines IF l <> '' AND l[1] <> '#']) AS n_data_lines
FROM described
