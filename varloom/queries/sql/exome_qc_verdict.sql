-- uses: read_qc_reports
WITH judged AS (
    SELECT path, sample_id, mean_coverage, mapping_rate, tstv_ratio,
           [coalesce(m::VARCHAR::DECIMAL(30, 2)::VARCHAR, 'NA')
            FOR m IN [mean_coverage, mapping_rate, tstv_ratio]] AS shown,
           if(mean_coverage >= 100, '', 'LOW_COVERAGE(' || shown[1] || 'x < 100x); ')
           || if(mapping_rate >= 95, '', 'LOW_MAPPING_RATE(' || shown[2] || '% < 95.0%); ')
           || if(tstv_ratio BETWEEN 3.0 AND 3.5, '', 'ABNORMAL_TSTV(' || shown[3] || ', expected 3.0-3.5); ') AS reasons
    FROM read_qc_reports
    WHERE sample_id IN (SELECT sample_id FROM samples WHERE assay = 'WES')
)
SELECT * EXCLUDE (shown, reasons), reasons = '' AS qc_status, reasons AS fail_reasons FROM judged
