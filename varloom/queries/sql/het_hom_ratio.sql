-- uses: reliable_calls
SELECT sample_id, population, count(*) FILTER (copies = 1) AS n_het, count(*) FILTER (copies = 2) AS n_hom,
       n_het / nullif(n_hom, 0) AS het_hom_ratio
FROM (SELECT DISTINCT sample_id FROM genotypes)
LEFT JOIN reliable_calls USING (sample_id)
LEFT JOIN samples USING (sample_id)
GROUP BY sample_id, population
