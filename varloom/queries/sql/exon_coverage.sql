-- uses: base_depths
WITH exon_positions AS (
    SELECT DISTINCT transcript_id, symbol, chr, unnest(generate_series(exon.start_pos, exon.end_pos)) AS pos
    FROM (SELECT *, unnest(exons) AS exon FROM transcripts WHERE canonical)
)
SELECT sample_id, transcript_id, symbol, exon_bases, count(*) AS covered_bases,
       count(*) FILTER (depth >= 30) AS bases_30x, sum(depth) / exon_bases AS mean_depth
FROM (SELECT *, count(*) OVER (PARTITION BY transcript_id) AS exon_bases FROM exon_positions)
JOIN base_depths USING (chr, pos)
GROUP BY sample_id, transcript_id, symbol, exon_bases
