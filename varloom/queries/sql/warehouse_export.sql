-- uses: clinical_annotation, carriers
SELECT v.*, sample_id, zygosity, patient_id, call_date
FROM clinical_annotation v
JOIN carriers USING (chr, pos, ref, alt)
LEFT JOIN samples USING (sample_id)
