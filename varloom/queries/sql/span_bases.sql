-- The bases that each site changes, in every transcript that holds all of them.
-- uses: store_sites, transcript_bases
SELECT *
FROM (SELECT *, unnest(generate_series(span_start, span_end)) AS base_pos FROM store_sites)
JOIN transcript_bases USING (chr, base_pos)
QUALIFY count(*) OVER (PARTITION BY chr, pos, ref, alt, transcript_id) = span_end - span_start + 1
