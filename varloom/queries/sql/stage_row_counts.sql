-- uses: annotated_rare_variants
SELECT unnest(['variant_summary', 'rare_variants', 'annotated']) AS table_name,
       unnest([(SELECT count(*) FROM variant_summary), (SELECT count(*) FROM rare_variants),
               (SELECT count(*) FROM annotated_rare_variants)]) AS row_count
