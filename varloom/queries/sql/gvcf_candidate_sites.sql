-- uses: called_gvcf_records
WITH sites AS (
    SELECT cohort, chr, pos, first(ref ORDER BY length(ref) DESC, ref) AS site_ref, count(*) AS n_records
    FROM called_gvcf_records
    WHERE len(real_alts) > 0
    GROUP BY ALL
), alleles AS (
    SELECT DISTINCT cohort, chr, pos, end_pos, ref, unnest(real_alts) AS alt FROM called_gvcf_records
), site_alleles AS (
    SELECT s.*, alt || site_ref[length(ref) + 1:] AS alt FROM sites s JOIN alleles USING (cohort, chr, pos)
    UNION
    SELECT s.*, '*' FROM sites s
    JOIN alleles a ON a.cohort = s.cohort AND a.chr = s.chr AND a.pos < s.pos AND a.end_pos >= s.pos
    WHERE length(alt) < length(ref)
)
SELECT cohort, chr, pos, site_ref AS ref, list(alt ORDER BY alt = '*', alt) AS alts, n_records
FROM site_alleles
GROUP BY ALL
