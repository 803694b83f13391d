-- uses: base_depths
SELECT sample_id, coalesce(sum(depth), 0)::BIGINT AS aligned_bases, count(depth) AS covered_positions,
       aligned_bases / nullif(covered_positions, 0) AS mean_coverage, coalesce(max(depth), 0) AS max_depth
FROM (SELECT DISTINCT sample_id FROM alignments)
LEFT JOIN base_depths USING (sample_id)
GROUP BY sample_id
