-- uses: read_vcf_records
SELECT *, generate_subscripts(alts, 1)::INTEGER AS alt_index, unnest(alts) AS alt FROM read_vcf_records
