-- uses: read_qc_reports
SELECT count(*) AS total, count(*) FILTER (qc_status) AS passed, total - passed AS failed,
       100 * passed / nullif(total, 0) AS passed_pct, 100 * failed / nullif(total, 0) AS failed_pct,
       avg(mean_coverage) AS coverage_mean, stddev_samp(mean_coverage) AS coverage_sd,
       min(mean_coverage) AS coverage_min, max(mean_coverage) AS coverage_max,
       avg(mapping_rate) AS mapping_rate_mean, stddev_samp(mapping_rate) AS mapping_rate_sd,
       avg(tstv_ratio) AS tstv_mean, stddev_samp(tstv_ratio) AS tstv_sd
FROM read_qc_reports
