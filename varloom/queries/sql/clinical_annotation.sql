-- uses: annotated_rare_variants, gene_links
WITH assertions AS (
    SELECT chr, pos, ref, alt, list(significance) AS significances, list(condition_name) AS conditions
    FROM known_variants
    WHERE resource = 'clinvar'
    GROUP BY ALL
), genes AS (
    SELECT gene_symbol, list(phenotype) AS phenotypes, list(inheritance) AS inheritances FROM gene_links GROUP BY ALL
)
SELECT v.*,
       coalesce(list_sort(list_distinct(significances)), []) AS clinvar_assertions,
       coalesce(list_sort(list_distinct(conditions)), []) AS clinvar_conditions,
       coalesce(list_sort(list_distinct(phenotypes)), []) AS gene_phenotypes,
       coalesce(list_sort(list_distinct(inheritances)), []) AS gene_inheritance
FROM annotated_rare_variants v
LEFT JOIN assertions USING (chr, pos, ref, alt)
LEFT JOIN genes USING (gene_symbol)
