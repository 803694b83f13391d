-- uses: damaging_calls, gene_links
SELECT sample_id, gene_symbol, if(n_hom > 0, 'homozygous', 'possible_compound_het') AS model, n_hom, n_het, variant_ids,
       EXISTS (SELECT 1 FROM gene_links l
               WHERE l.gene_symbol = hits.gene_symbol AND inheritance = 'AR') AS known_recessive
FROM (
    SELECT sample_id, gene_symbol, count(DISTINCT variant_id) FILTER (zygosity = 'hom') AS n_hom,
           count(DISTINCT variant_id) FILTER (zygosity = 'het') AS n_het,
           list(DISTINCT variant_id ORDER BY variant_id) AS variant_ids
    FROM damaging_calls
    GROUP BY ALL
) hits
WHERE n_hom > 0 OR n_het > 1
