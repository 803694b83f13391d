-- The depth of every covered position, by expanding each read base by base.
WITH reads AS (
    SELECT sample_id, chr, pos, regexp_extract_all(cigar, '\d+[MDN=X]') AS operations, count(*) AS copies
    FROM alignments
    WHERE flag & (4 + 256 + 512 + 1024) = 0 AND chr IS NOT NULL AND pos IS NOT NULL
      AND regexp_full_match(cigar, '(\d{1,9}[MIDNSHP=X])+')
    GROUP BY ALL
), steps AS (
    SELECT *, generate_subscripts(operations, 1) AS step, unnest(operations) AS operation FROM reads
), walked AS (
    SELECT *, operation[:-2]::BIGINT AS n,
           pos + (sum(n) OVER (PARTITION BY sample_id, chr, pos, operations ORDER BY step))::BIGINT AS past_end
    FROM steps
)
SELECT sample_id, chr, pos, sum(copies)::BIGINT AS depth
FROM (
    SELECT sample_id, chr, copies, unnest(range(past_end - n, past_end)) AS pos
    FROM walked
    WHERE operation[-1] IN ('M', '=', 'X')
)
GROUP BY ALL
