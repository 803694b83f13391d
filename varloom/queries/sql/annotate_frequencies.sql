-- uses: store_sites
WITH frequencies AS (
    SELECT chr, pos, ref, alt, max(nullif(af_joint, 'NaN')) AS gnomad_af,
           max(nullif(COLUMNS('^af_(afr|amr|eas|nfe|sas)$'), 'NaN')) AS 'gnomad_\1_af'
    FROM population_freqs
    GROUP BY ALL
), assertions AS (
    SELECT chr, pos, ref, alt, string_agg(DISTINCT lower(significance), '&' ORDER BY lower(significance)) AS clin_sig
    FROM known_variants
    WHERE resource = 'clinvar'
    GROUP BY ALL
)
SELECT chr, pos, ref, alt, COLUMNS('^gnomad_'),
       greatest(gnomad_afr_af, gnomad_amr_af, gnomad_eas_af, gnomad_nfe_af, gnomad_sas_af) AS max_af, clin_sig
FROM store_sites
LEFT JOIN frequencies USING (chr, pos, ref, alt)
LEFT JOIN assertions USING (chr, pos, ref, alt)
