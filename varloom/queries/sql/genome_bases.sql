-- One row per base of the genome, upper-cased.
SELECT chr, start_pos + generate_subscripts(bases, 1) - 1 AS pos, unnest(bases) AS base
FROM (SELECT *, string_split(upper(seq), '') AS bases FROM genome_tiles)
