-- uses: judged_trios
SELECT cohort, sample_id, mother, father, count(*) AS n_sites, count(*) FILTER (NOT is_explained) AS n_violations,
       n_violations / n_sites AS violation_rate
FROM judged_trios
GROUP BY cohort, sample_id, mother, father
