-- uses: annotated_rare_variants, carriers
SELECT gene_symbol, variant_id, consequence_impact, sample_id, zygosity
FROM annotated_rare_variants JOIN carriers USING (chr, pos, ref, alt)
WHERE gene_symbol IS NOT NULL AND consequence_impact IN ('high_impact', 'moderate_impact')
