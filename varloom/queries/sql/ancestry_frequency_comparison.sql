-- uses: rare_variants
WITH cohort AS (
    SELECT chr, pos, ref, alt, population, count(DISTINCT sample_id) AS total_samples,
           sum(copies)::BIGINT AS allele_count
    FROM reliable_calls JOIN samples USING (sample_id) SEMI JOIN rare_variants USING (chr, pos, ref, alt)
    WHERE population IN ('AFR', 'AMR', 'EAS', 'NFE', 'SAS')
    GROUP BY ALL
), catalogue AS (
    SELECT chr, pos, ref, alt, population, max(af) FILTER (NOT isnan(af)) AS catalogue_af
    FROM (
        SELECT *, unnest(['AFR', 'AMR', 'EAS', 'NFE', 'SAS']) AS population,
               unnest([af_afr, af_amr, af_eas, af_nfe, af_sas]) AS af
        FROM population_freqs
    )
    GROUP BY ALL
)
SELECT cohort.*, allele_count / (2 * total_samples) AS cohort_af, catalogue_af,
       cohort_af / nullif(catalogue_af, 0) AS fold
FROM cohort LEFT JOIN catalogue USING (chr, pos, ref, alt, population)
WHERE allele_count > 0
