-- uses: normalize_cohort, classify_variants
WITH alleles AS (
    SELECT path, status, NOT regexp_matches(alt, '[^ACGTN]') AS spelled,
           spelled AND length(ref) <> length(alt) AS indel,
           [ref[i] || alt[i] FOR i IN generate_series(1, length(ref)) IF ref[i] <> alt[i]] AS changes,
           if(spelled AND NOT indel AND len(changes) = 1, changes[1], NULL) AS snp
    FROM normalize_cohort
    WHERE alt NOT IN ('<NON_REF>', '<*>', '.')
), files AS (
    SELECT path, count(*) FILTER (variant_class <> 'REF') AS records_before
    FROM (SELECT DISTINCT path FROM vcf_lines WHERE starts_with(path, 'joint/'))
    LEFT JOIN classify_variants USING (path)
    GROUP BY path
)
SELECT path, records_before, count(status) AS records_after, count(*) FILTER (status = 'changed') AS n_changed,
       count(*) FILTER (status = 'mismatch') AS n_mismatch, count(snp) AS n_snps, count(*) FILTER (indel) AS n_indels,
       count(*) FILTER (snp IN ('AG', 'GA', 'CT', 'TC'))
           / nullif(count(*) FILTER (regexp_full_match(snp, '[AG][CT]|[CT][AG]')), 0) AS tstv_ratio,
       coalesce(tstv_ratio < 1 OR tstv_ratio >= 6, false) AS unusual_tstv
FROM files LEFT JOIN alleles USING (path)
GROUP BY path, records_before
