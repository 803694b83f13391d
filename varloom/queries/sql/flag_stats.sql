WITH reads AS (
    SELECT sample_id, flag, flag & 512 = 0 AS ok, ok AND flag & 1 > 0 AND flag & (256 + 2048) = 0 AS pair
    FROM alignments
)
SELECT sample_id, count(*) AS total, count(*) FILTER (NOT ok) AS qc_failed, count(*) FILTER (ok) AS passed,
       count(*) FILTER (ok AND flag & 256 > 0) AS secondary,
       count(*) FILTER (ok AND flag & 2048 > 0) AS supplementary,
       count(*) FILTER (ok AND flag & 1024 > 0) AS duplicates,
       count(*) FILTER (ok AND flag & 4 = 0) AS mapped,
       count(*) FILTER (pair) AS paired,
       count(*) FILTER (pair AND flag & 64 > 0) AS read1,
       count(*) FILTER (pair AND flag & 128 > 0) AS read2,
       count(*) FILTER (pair AND flag & 2 > 0 AND flag & 4 = 0) AS properly_paired,
       count(*) FILTER (pair AND flag & 8 > 0 AND flag & 4 = 0) AS singletons,
       100 * mapped / nullif(passed, 0) AS mapping_rate
FROM reads
GROUP BY sample_id
