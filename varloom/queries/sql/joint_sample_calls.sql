-- uses: combine_gvcfs
WITH ranked AS (
    SELECT *, list_sort(pl) AS sorted, coalesce(sorted[1] < sorted[-1], false) AS called,
           flatten([[j || '/' || k FOR j IN range(k + 1)] FOR k IN range(len(ad))]) AS names
    FROM combine_gvcfs
)
SELECT cohort, chr, pos, sample_id, if(called, names[list_position(pl, sorted[1])], './.') AS gt,
       if(called, least(sorted[2] - sorted[1], 99), NULL) AS gq, ad, dp,
       if(called, pl[1] - sorted[1], 0)::BIGINT AS alt_evidence
FROM ranked
