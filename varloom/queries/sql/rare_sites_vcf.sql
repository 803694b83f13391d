-- uses: normalize_cohort, rare_variants
SELECT chr, pos, min(id) AS id, ref, alt FROM normalize_cohort SEMI JOIN rare_variants USING (chr, pos) GROUP BY ALL
