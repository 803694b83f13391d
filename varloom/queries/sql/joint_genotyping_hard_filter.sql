-- uses: site_annotations
WITH ids AS (
    SELECT cohort, s.chr, s.pos, string_agg(DISTINCT id, ';' ORDER BY id) AS id
    FROM (
        SELECT *, len([n FOR n IN range(1, least(length(ref), length(alt))) IF ref[-n:] = alt[-n:]]) AS padding
        FROM (SELECT *, unnest(alts) AS alt FROM joint_site_calls)
    ) s
    JOIN known_variants k ON (k.chr, k.pos, k.ref, k.alt) = (s.chr, s.pos, s.ref[:-padding - 1], s.alt[:-padding - 1])
    WHERE resource = 'dbsnp'
    GROUP BY ALL
), called AS (
    SELECT cohort, chr, pos, count(*) FILTER (gt <> './.') AS n_called FROM joint_sample_calls GROUP BY ALL
)
SELECT cohort, chr, pos, id, ref, alts, qual, ac, an, n_called,
       if(round(qd, 6) < 2 OR round(fs, 6) > 60 OR round(mq, 6) < 40 OR round(mq_rank_sum, 6) < -12.5
          OR round(read_pos_rank_sum, 6) < -8, 'HARD_FILTER', 'PASS') AS filter
FROM joint_site_calls
JOIN site_annotations USING (cohort, chr, pos)
JOIN called USING (cohort, chr, pos)
LEFT JOIN ids USING (cohort, chr, pos)
