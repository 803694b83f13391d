-- uses: carried_alleles
SELECT a.caller AS first_caller, b.caller AS second_caller, sample_id, count(*) AS n_overlap,
       count(*) FILTER (a.copies = b.copies) AS n_concordant, n_concordant / n_overlap AS concordance
FROM carried_alleles a JOIN carried_alleles b USING (sample_id, chr, pos, ref, alt)
WHERE a.caller < b.caller AND 'truth' NOT IN (a.caller, b.caller)
GROUP BY a.caller, b.caller, sample_id
