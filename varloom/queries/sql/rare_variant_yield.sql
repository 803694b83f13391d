-- uses: annotated_rare_variants
SELECT *, n_rare / nullif(n_variants, 0) AS rare_share, n_high_impact / nullif(n_variants, 0) AS high_impact_share
FROM (
    SELECT (SELECT count(DISTINCT variant_id) FROM variant_summary) AS n_variants,
           count(DISTINCT variant_id) AS n_rare,
           count(DISTINCT variant_id) FILTER (is_novel) AS n_novel,
           count(DISTINCT variant_id) FILTER (consequence_impact = 'high_impact') AS n_high_impact
    FROM annotated_rare_variants
)
