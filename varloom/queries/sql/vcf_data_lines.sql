-- Every data line, split into fields, with the reason why it is invalid if it is.
WITH widths AS (
    SELECT path, len(string_split(arg_min(line, line_no), chr(9))) AS width
    FROM vcf_lines
    WHERE starts_with(line, '#CHROM')
    GROUP BY path
)
SELECT path, line_no, line, string_split(line, chr(9)) AS f,
       CASE WHEN width IS NULL THEN 'no_header'
            WHEN len(f) < 8 OR len(f) <> width THEN 'field_count'
            WHEN NOT regexp_full_match(f[2], '\d{1,18}') OR regexp_full_match(f[2], '0+') THEN 'bad_pos'
            WHEN NOT regexp_full_match(f[4], '[ACGTNacgtn]+') THEN 'bad_ref'
            WHEN contains(',' || f[5] || ',', ',,') THEN 'bad_alt' END AS reason
FROM vcf_lines
LEFT JOIN widths USING (path)
WHERE line <> '' AND NOT starts_with(line, '#')
