-- uses: het_hom_ratio
SELECT coalesce(population, 'unknown') AS population, count(*) AS n_samples, count(ratio) AS n_rated,
       avg(ratio) AS mean_ratio, stddev_samp(ratio) AS sd_ratio,
       min(ratio) AS min_ratio, median(ratio) AS median_ratio, max(ratio) AS max_ratio
FROM (SELECT population, r.het_hom_ratio AS ratio FROM het_hom_ratio r)
GROUP BY 1
