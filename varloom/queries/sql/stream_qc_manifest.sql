-- uses: qc_report_rows
SELECT sample_id, 'gvcfs/' || sample_id || '.g.vcf.gz' AS gvcf, gvcf || '.tbi' AS gvcf_index, path AS report
FROM qc_report_rows
WHERE sample_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY modified_at DESC, path DESC, row_no DESC) = 1 AND qc_status
