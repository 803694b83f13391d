-- uses: gvcf_record_changes
WITH variants AS (SELECT * FROM gvcf_record_changes WHERE len(real_alts) > 0)
SELECT sample_id, metric, bucket, count(*) AS n
FROM (
    SELECT sample_id, 'substitution' AS metric, unnest(snps) AS bucket FROM variants
    UNION ALL SELECT sample_id, 'indel_length', unnest(indels)::VARCHAR FROM variants
    UNION ALL SELECT sample_id, 'quality',
        if(isfinite(qual), (floor(qual / 10) * 10)::HUGEINT::VARCHAR, 'NA') FROM variants
    UNION ALL SELECT sample_id, 'depth', coalesce(dp::VARCHAR, 'NA') FROM variants
)
GROUP BY ALL
