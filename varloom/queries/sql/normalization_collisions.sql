-- uses: normal_forms
SELECT split_part(path, '/', 2) AS cohort, chr, norm_pos AS pos, norm_ref AS ref, norm_alt AS alt,
       count(*) AS n_records, count(DISTINCT (a.pos, a.ref, a.alt)) AS n_spellings,
       min(a.pos) AS first_old_pos, max(a.pos) AS last_old_pos
FROM vcf_alleles a JOIN normal_forms USING (chr, pos, ref, alt)
WHERE status IN ('changed', 'unchanged')
GROUP BY ALL
HAVING count(*) > 1
