-- uses: annotated_rare_variants
SELECT DISTINCT ON (variant_id) variant_id, transcript_id, gene_symbol, consequence, consequence_impact,
       count(DISTINCT transcript_id) OVER (PARTITION BY variant_id) AS n_transcripts
FROM annotated_rare_variants
ORDER BY list_position(['high_impact', 'moderate_impact', 'low_impact', 'modifier'], consequence_impact),
         transcript_id, consequence, gene_symbol
