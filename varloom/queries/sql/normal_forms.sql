-- The normal form of every allele in the VCFs, gVCFs and benchmark calls, by shifting one base at a time.
-- uses: vcf_alleles, genome_bases
WITH RECURSIVE alleles AS (
    SELECT chr, pos, ref, alt FROM vcf_alleles
    UNION SELECT chr, pos, ref, unnest(alts) FROM gvcf_records
    UNION SELECT chr, pos, upper(ref), unnest(string_split(upper(alt), ',')) FROM benchmark_calls
), checked AS (
    SELECT a.chr, a.pos, ref, alt,
           CASE WHEN NOT regexp_full_match(ref || ' ' || alt, '[ACGTN]+ [ACGTN]+') OR ref = alt THEN 'skipped'
                WHEN string_agg(base, '' ORDER BY spanned) IS DISTINCT FROM ref THEN 'mismatch' END AS problem
    FROM (SELECT *, unnest(range(pos, pos + greatest(length(ref), 1))) AS spanned FROM alleles WHERE alt IS NOT NULL) a
    LEFT JOIN genome_bases g ON g.chr = a.chr AND g.pos = spanned
    GROUP BY a.chr, a.pos, ref, alt
), shifted AS (
    SELECT chr, pos, ref, alt, problem, pos AS p, ref AS r, alt AS a, 0 AS step FROM checked
    UNION ALL
    SELECT chr, pos, ref, alt, problem, p - length(prefix), prefix || r[:-2], prefix || a[:-2], step + 1
    FROM (
        SELECT s.*, if(least(length(r), length(a)) > 1, '', upper(t.seq[p - t.start_pos])) AS prefix
        FROM shifted s
        LEFT JOIN genome_tiles t ON t.chr = s.chr AND p - 1 BETWEEN t.start_pos AND t.start_pos + length(t.seq) - 1
        WHERE problem IS NULL AND r[-1] = a[-1]
    )
    WHERE prefix IS NOT NULL
), trimmed AS (
    SELECT *, if(problem IS NULL, len([n FOR n IN range(1, least(length(r), length(a))) IF r[:n] = a[:n]]), 0) AS shared
    FROM (SELECT * FROM shifted QUALIFY step = max(step) OVER (PARTITION BY chr, pos, ref, alt))
)
SELECT chr, pos, ref, alt, p + shared AS norm_pos, r[shared + 1:] AS norm_ref, a[shared + 1:] AS norm_alt,
       coalesce(problem, if((norm_pos, norm_ref, norm_alt) = (pos, ref, alt), 'unchanged', 'changed')) AS status
FROM trimmed
