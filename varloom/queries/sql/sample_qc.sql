-- uses: sample_mean_coverage, flag_stats, sample_variant_stats
WITH judged AS (
    SELECT sample_id, mean_coverage, mapping_rate, tstv_ratio, coalesce(n_blocks + n_records, 0) AS n_variants,
           [coalesce(m::VARCHAR::DECIMAL(30, 2)::VARCHAR, 'NA')
            FOR m IN [mean_coverage, mapping_rate, tstv_ratio]] AS shown,
           if(mean_coverage >= 30, '', 'LOW_COVERAGE(' || shown[1] || 'x < 30x); ')
           || if(mapping_rate >= 95, '', 'LOW_MAPPING_RATE(' || shown[2] || '% < 95.0%); ')
           || if(tstv_ratio BETWEEN 1.8 AND 2.5, '', 'ABNORMAL_TSTV(' || shown[3] || ', expected 1.8-2.5); ') AS reasons
    FROM sample_mean_coverage
    JOIN flag_stats USING (sample_id)
    FULL JOIN sample_variant_stats USING (sample_id)
)
SELECT * EXCLUDE (shown, reasons), reasons = '' AS qc_status, reasons AS fail_reasons FROM judged
