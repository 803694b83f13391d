-- uses: sensitivity_tranches
WITH cutoffs AS (SELECT mode, list(min_score ORDER BY level::DOUBLE) AS cutoff FROM sensitivity_tranches GROUP BY mode)
SELECT path, line_no, mode, qd AS score,
       CASE WHEN qd IS NULL OR cutoff IS NULL OR r.filter <> 'PASS' THEN r.filter
            WHEN qd >= cutoff[2] THEN 'PASS'
            WHEN qd >= cutoff[3] THEN 'VQSRTranche' || mode || '99.00to99.90'
            WHEN qd >= cutoff[4] THEN 'VQSRTranche' || mode || '99.90to100.00'
            ELSE 'VQSRTranche' || mode || '99.90to100.00+' END AS filter
FROM label_training_sites
JOIN hard_filter_sites USING (path, line_no)
JOIN read_vcf_records r USING (path, line_no)
LEFT JOIN cutoffs USING (mode)
