-- uses: reliable_calls
SELECT concat_ws('-', chr, pos, ref, alt) AS variant_id, chr, pos, ref, alt, count(DISTINCT sample_id) AS total_samples,
       count(*) FILTER (copies = 2) AS no_of_homs, count(*) FILTER (copies = 1) AS no_of_hets,
       avg(lad) AS avg_lad, avg(dp) AS avg_dp, avg(gq) AS avg_gq,
       sum(copies)::BIGINT AS allele_count, allele_count / (2 * total_samples) AS cohort_af
FROM reliable_calls
GROUP BY chr, pos, ref, alt
