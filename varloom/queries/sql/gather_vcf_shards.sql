-- uses: read_vcf_records
SELECT split_part(path, '/', 2) AS cohort,
       row_number() OVER (PARTITION BY cohort
                          ORDER BY replace(chr[4:], 'X', '23')::INTEGER, pos, path, line_no) AS record_no,
       chr, pos, ref, alts, path, line_no
FROM read_vcf_records
WHERE regexp_full_match(chr, 'chr([1-9]|1[0-9]|2[0-2]|X)')
