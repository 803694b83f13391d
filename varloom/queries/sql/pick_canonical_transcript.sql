-- uses: annotated_rare_variants
SELECT DISTINCT ON (variant_id) variant_id, transcript_id, gene_symbol, consequence, consequence_impact,
       coalesce(canonical, false) AS is_canonical
FROM annotated_rare_variants
LEFT JOIN (SELECT transcript_id, canonical FROM transcripts) USING (transcript_id)
ORDER BY is_canonical DESC,
         list_position(['high_impact', 'moderate_impact', 'low_impact', 'modifier'], consequence_impact),
         transcript_id, consequence, gene_symbol
