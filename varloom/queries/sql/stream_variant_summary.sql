-- uses: variant_summary
SELECT * FROM variant_summary
