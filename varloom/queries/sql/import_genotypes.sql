-- uses: normal_forms, decompose_calls
SELECT chr, norm_pos AS pos, norm_ref AS ref, norm_alt AS alt, filter, sample_id, gt, ad, dp, gq,
       coalesce(list_sum(lad), list_sum(ad))::INTEGER AS lad
FROM decompose_calls
JOIN (SELECT path, line_no, sample_no, lad FROM read_vcf_calls) USING (path, line_no, sample_no)
JOIN (SELECT path, line_no, filter FROM read_vcf_records) USING (path, line_no)
JOIN normal_forms USING (chr, pos, ref, alt)
