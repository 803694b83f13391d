-- uses: base_depths
SELECT sample_id, chr, min(pos) AS start_pos, max(pos) AS end_pos, depth
FROM (SELECT *, pos - row_number() OVER (PARTITION BY sample_id, chr, depth ORDER BY pos) AS run FROM base_depths)
GROUP BY sample_id, chr, depth, run
