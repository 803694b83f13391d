-- uses: cohort_qc
SELECT sample_id, gvcf, count(*) AS n_entries,
       CASE WHEN f.path IS NULL THEN 'missing_gvcf'
            WHEN f.size_bytes = 0 THEN 'empty_gvcf'
            WHEN i.path IS NULL THEN 'missing_index'
            ELSE 'ok' END AS status,
       f.size_bytes
FROM cohort_qc
LEFT JOIN stored_files f ON f.path = gvcf
LEFT JOIN stored_files i ON i.path = gvcf_index
GROUP BY ALL
