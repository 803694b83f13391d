-- uses: sample_qc
WITH passing_records AS (
    FROM gvcf_records SEMI JOIN (FROM sample_qc WHERE qc_status) USING (sample_id)
), gvcf_records AS (FROM passing_records)
SELECT * FROM {joint_genotyping_hard_filter}
JOIN (SELECT cohort, count(DISTINCT sample_id) AS n_samples FROM gvcf_records GROUP BY ALL) USING (cohort)
