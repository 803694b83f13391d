-- uses: read_qc_reports
SELECT reason, count(*) AS n_samples
FROM (SELECT *, unnest(['LOW_COVERAGE', 'LOW_MAPPING_RATE', 'ABNORMAL_TSTV']) AS reason FROM read_qc_reports)
WHERE NOT qc_status AND contains(fail_reasons, reason)
GROUP BY reason
