-- uses: damaging_calls
SELECT gene_symbol, count(DISTINCT variant_id) AS n_variants,
       count(DISTINCT variant_id) FILTER (consequence_impact = 'high_impact') AS n_high_impact,
       count(DISTINCT sample_id) AS n_carriers, count(DISTINCT sample_id) FILTER (zygosity = 'hom') AS n_hom_carriers,
       count(DISTINCT patient_id) AS n_patients
FROM damaging_calls LEFT JOIN samples USING (sample_id)
GROUP BY gene_symbol
