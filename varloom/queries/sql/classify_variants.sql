-- uses: vcf_alleles
WITH classed AS (
    SELECT path, line_no, [ref[i] || alt[i] FOR i IN generate_series(1, length(ref)) IF ref[i] <> alt[i]] AS changes,
           CASE WHEN regexp_matches(alt, '[^ACGTN]') OR alt = ref THEN 'OTHER'
                WHEN length(alt) <> length(ref) THEN 'INDEL'
                WHEN len(changes) = 1 THEN 'SNP'
                ELSE 'MNP' END AS class
    FROM vcf_alleles
    WHERE alt NOT IN ('<NON_REF>', '<*>', '.')
)
SELECT path, line_no, chr, pos, count(class)::INTEGER AS n_alts,
       CASE count(DISTINCT class) WHEN 0 THEN 'REF' WHEN 1 THEN min(class) ELSE 'MIXED' END AS variant_class,
       (count(*) FILTER (class = 'SNP' AND changes[1] IN ('AG', 'GA', 'CT', 'TC')))::INTEGER AS transitions,
       (count(*) FILTER (class = 'SNP' AND NOT contains(changes[1], 'N')) - transitions)::INTEGER AS transversions
FROM read_vcf_records
LEFT JOIN classed USING (path, line_no)
GROUP BY path, line_no, chr, pos
