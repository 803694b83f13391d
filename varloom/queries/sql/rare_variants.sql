-- uses: variant_summary
SELECT s.*, coalesce(af_joint, 0) AS gnomad_af_joint,
       COLUMNS('^(af_afr|af_amr|af_eas|af_nfe|af_sas|ac|an|nhomalt)$') AS 'gnomad_\1', listed IS NULL AS is_novel
FROM variant_summary s
LEFT JOIN (SELECT *, true AS listed FROM population_freqs) USING (chr, pos, ref, alt)
WHERE coalesce(af_joint, 0) < 0.01
