-- uses: label_training_sites, hard_filter_sites
WITH scored AS (
    SELECT mode, known, truth, qd FROM label_training_sites JOIN hard_filter_sites USING (path, line_no)
    WHERE qd IS NOT NULL
), truth_sites AS (
    SELECT mode, qd, count(*) OVER (PARTITION BY mode) AS n_truth,
           count(*) OVER (PARTITION BY mode ORDER BY qd DESC) AS reaching
    FROM scored
    WHERE truth
), cutoffs AS (
    SELECT mode, level, n_truth, max(qd) AS min_score
    FROM (SELECT *, unnest(['90.00', '99.00', '99.90', '100.00']) AS level FROM truth_sites)
    WHERE 100 * reaching >= level::DECIMAL(5, 2) * n_truth
    GROUP BY ALL
)
SELECT mode, level, min_score, n_truth, count(*) FILTER (truth) AS truth_retained,
       count(*) FILTER (known) AS n_known, count(*) FILTER (NOT known) AS n_novel
FROM cutoffs JOIN scored USING (mode)
WHERE qd >= min_score
GROUP BY ALL
