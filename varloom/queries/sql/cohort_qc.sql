-- uses: read_qc_reports
SELECT sample_id, 'gvcfs/' || sample_id || '.g.vcf.gz' AS gvcf, gvcf || '.tbi' AS gvcf_index
FROM read_qc_reports
WHERE qc_status AND sample_id IS NOT NULL
