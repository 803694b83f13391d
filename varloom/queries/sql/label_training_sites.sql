-- uses: classify_variants, known_variant_matches
WITH roles (resource, mode, known, training, truth, prior) AS (
    VALUES ('hapmap', 'SNP', false, true, true, 15), ('omni', 'SNP', false, true, true, 12),
           ('1000G', 'SNP', false, true, false, 10), ('mills', 'INDEL', false, true, true, 12),
           ('dbsnp', 'SNP', true, false, false, 2), ('dbsnp', 'INDEL', true, false, false, 2)
)
SELECT path, line_no, chr, pos, mode, coalesce(bool_or(known), false) AS known,
       coalesce(bool_or(training), false) AS training, coalesce(bool_or(truth), false) AS truth,
       max(prior)::DOUBLE AS prior
FROM (
    SELECT *, if(variant_class IN ('SNP', 'MNP'), 'SNP', 'INDEL') AS mode
    FROM classify_variants
    WHERE variant_class <> 'REF'
)
LEFT JOIN (SELECT * FROM known_variant_matches JOIN roles USING (resource)) USING (path, line_no, mode)
GROUP BY ALL
