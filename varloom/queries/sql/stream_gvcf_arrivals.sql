-- uses: cohort_manifest
SELECT gvcf, gvcf_index, sample_id,
       trunc((epoch_us(i.modified_at) - epoch_us(f.modified_at)) / 1e6)::BIGINT AS index_lag_seconds,
       i.modified_at < f.modified_at AS stale_index
FROM cohort_manifest
JOIN stored_files f ON f.path = gvcf AND f.size_bytes > 0
JOIN stored_files i ON i.path = gvcf_index
