-- The candidates stand in as benchmark calls to be normalized, and then as the variant store to be annotated.
-- uses: judged_trios
WITH benchmark_calls AS MATERIALIZED (
    SELECT cohort, sample_id, chr, pos, ref, alt, if(child_gt = allele || '/' || allele, 'hom', 'het') AS zygosity
    FROM (SELECT *, unnest(alts) AS alt, generate_subscripts(alts, 1) AS allele FROM judged_trios)
    WHERE NOT is_explained AND filter = 'PASS' AND alt <> '*'
      AND list_contains(string_split(child_gt, '/'), allele::VARCHAR)
      AND NOT list_contains(string_split(mother_gt || '/' || father_gt, '/'), allele::VARCHAR)
      AND list_min([ad[1] + ad[allele + 1] FOR ad IN depths]) >= 20
), normalized AS (
    SELECT cohort, sample_id, chr, pos AS site_pos, norm_pos AS pos, norm_ref AS ref, norm_alt AS alt, zygosity
    FROM benchmark_calls JOIN {normal_forms} USING (chr, pos, ref, alt)
), genotypes AS MATERIALIZED (
    SELECT DISTINCT normalized.*, listed IS NULL AS is_novel
    FROM normalized LEFT JOIN (SELECT *, true AS listed FROM population_freqs) USING (chr, pos, ref, alt)
    WHERE af_joint IS NULL OR af_joint < 0.01
), annotations AS (
    SELECT * RENAME (chr AS chrom) FROM {predict_consequences}
)
SELECT genotypes.*, transcript_id, symbol AS gene_symbol, consequence,
       coalesce(impact, 'modifier') AS consequence_impact
FROM genotypes
JOIN {classed_annotations} USING (chr, pos, ref, alt)
LEFT JOIN (SELECT transcript_id, symbol FROM transcripts) USING (transcript_id)
