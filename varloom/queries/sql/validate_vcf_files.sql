-- uses: vcf_data_lines
SELECT path, line_no, reason, line FROM vcf_data_lines WHERE reason IS NOT NULL
UNION ALL
SELECT DISTINCT path, 0, 'no_records', NULL FROM vcf_lines WHERE path NOT IN (SELECT path FROM vcf_data_lines)
