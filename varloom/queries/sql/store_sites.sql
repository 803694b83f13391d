-- The distinct variants of the store, with the span that each changes.
SELECT *, len([n FOR n IN generate_series(1, least(length(ref), length(alt))) IF ref[:n] = alt[:n]]) AS shared,
       pos + length(ref) - 1 AS ref_end,
       least(pos + shared, ref_end) AS span_start, greatest(pos + shared, ref_end) AS span_end
FROM (SELECT DISTINCT chr, pos, ref, alt FROM genotypes)
