-- uses: normal_forms, decompose_sites, decompose_calls
WITH genotypes_per_allele AS (
    SELECT path, line_no, alt_index, string_agg(gt, ',' ORDER BY sample_no) AS gts FROM decompose_calls GROUP BY ALL
)
SELECT path, line_no, alt_index, chr, norm_pos AS pos, norm_ref AS ref, norm_alt AS alt, id, qual, filter, info,
       s.pos AS old_pos, status, coalesce(gts, '') AS gts
FROM decompose_sites s
JOIN (SELECT path, line_no, id, qual, filter FROM read_vcf_records) USING (path, line_no)
JOIN normal_forms USING (chr, pos, ref, alt)
LEFT JOIN genotypes_per_allele USING (path, line_no, alt_index)
