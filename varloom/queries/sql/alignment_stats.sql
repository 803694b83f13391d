WITH reads AS (
    SELECT *, flag & 4 = 0 AS mapped, mapped AND nm IS NOT NULL AND read_length IS NOT NULL AS compared,
           mapped AND flag & 2 > 0 AND tlen > 0 AS sized
    FROM alignments
    WHERE flag & (256 + 2048) = 0
)
SELECT sample_id, count(*) AS n_reads, sum(read_length)::BIGINT AS total_bases, avg(read_length) AS avg_length,
       max(read_length) AS max_length, avg(mapq) FILTER (mapped) AS avg_mapq,
       count(*) FILTER (mapped AND mapq = 0) AS n_mapq0, (sum(nm) FILTER (mapped))::BIGINT AS mismatches,
       sum(nm) FILTER (compared) / nullif(sum(read_length) FILTER (compared), 0) AS error_rate,
       avg(tlen) FILTER (sized) AS avg_insert, stddev_samp(tlen) FILTER (sized) AS sd_insert
FROM reads
GROUP BY sample_id
