-- uses: joint_sample_calls
WITH totals AS (
    SELECT cohort, chr, pos, sum(alt_evidence)::DOUBLE AS qual, flatten(list(string_split(gt, '/'))) AS alleles,
           2 * count(*) FILTER (gt <> './.') AS an, count(*) FILTER (gt NOT IN ('./.', '0/0')) AS n_carriers,
           coalesce(sum(dp), 0)::BIGINT AS dp
    FROM joint_sample_calls
    GROUP BY ALL
)
SELECT cohort, chr, pos, ref, alts, qual,
       [len([a FOR a IN alleles IF a = k::VARCHAR]) FOR k IN generate_series(1, len(alts))] AS ac, an, n_carriers, dp
FROM gvcf_candidate_sites JOIN totals USING (cohort, chr, pos)
WHERE qual >= 30
