-- uses: joint_site_calls
WITH depths AS (
    SELECT cohort, chr, pos, sum(dp) FILTER (gt NOT IN ('./.', '0/0')) AS carrier_dp
    FROM joint_sample_calls GROUP BY ALL
), pooled AS (
    SELECT cohort, chr, pos, sqrt(avg(mq * mq) FILTER (NOT isnan(mq))) AS mq,
           median(mq_rank_sum) FILTER (NOT isnan(mq_rank_sum)) AS mq_rank_sum,
           median(read_pos_rank_sum) FILTER (NOT isnan(read_pos_rank_sum)) AS read_pos_rank_sum,
           sum(strands[1])::BIGINT AS a, sum(strands[2])::BIGINT AS b,
           sum(strands[3])::BIGINT AS c, sum(strands[4])::BIGINT AS d
    FROM (
        SELECT *, if(len(sb) = 4 AND list_count(sb) = 4 AND list_min(sb) >= 0, sb, NULL) AS strands
        FROM called_gvcf_records
        WHERE len(real_alts) > 0
    )
    GROUP BY ALL
), possible_tables AS (
    SELECT cohort, chr, pos,
           lgamma(a + b + 1) + lgamma(c + d + 1) + lgamma(a + c + 1) + lgamma(b + d + 1)
               - lgamma(a + b + c + d + 1) AS margins,
           margins - lgamma(a + 1) - lgamma(b + 1) - lgamma(c + 1) - lgamma(d + 1) AS observed,
           margins - lgamma(a + s + 1) - lgamma(b - s + 1) - lgamma(c - s + 1) - lgamma(d + s + 1) AS log_p
    FROM (SELECT *, unnest(generate_series(-least(a, d), least(b, c))) AS s FROM pooled)
), strand_bias AS (
    SELECT cohort, chr, pos, -10 * log10(greatest(sum(exp(log_p)), 1e-300)) AS phred
    FROM possible_tables
    WHERE log_p <= observed + ln(1 + 1e-7)
    GROUP BY ALL
)
SELECT cohort, chr, pos, qual / nullif(carrier_dp, 0) AS qd, mq, mq_rank_sum, read_pos_rank_sum,
       if(phred < 0.001, 0, phred) AS fs,
       ln((a + 1) * (d + 1) / ((b + 1) * (c + 1)) + (b + 1) * (c + 1) / ((a + 1) * (d + 1)))
           - abs(ln((a + 1) / (b + 1))) + abs(ln((c + 1) / (d + 1))) AS sor
FROM joint_site_calls
JOIN depths USING (cohort, chr, pos)
JOIN pooled USING (cohort, chr, pos)
LEFT JOIN strand_bias USING (cohort, chr, pos)
