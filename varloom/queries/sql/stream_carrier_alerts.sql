-- uses: annotated_rare_variants, carriers
SELECT chr, pos, ref, alt, sample_id, list_sort(list_distinct(list(gene_symbol))) AS genes, is_novel
FROM annotated_rare_variants JOIN carriers USING (chr, pos, ref, alt)
WHERE consequence_impact = 'high_impact'
GROUP BY ALL
