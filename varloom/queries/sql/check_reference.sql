-- uses: read_vcf_records, genome_bases
WITH compared AS (
    SELECT path, line_no, r.chr, r.pos, ref, coalesce(string_agg(base, '' ORDER BY spanned), '') AS found
    FROM (SELECT *, unnest(range(pos, pos + length(ref))) AS spanned FROM read_vcf_records) r
    LEFT JOIN genome_bases g ON g.chr = r.chr AND g.pos = spanned
    GROUP BY ALL
)
SELECT path, line_no, chr, pos, ref,
       CASE WHEN chr NOT IN (SELECT chr FROM genome_tiles) THEN 'unknown_contig'
            WHEN length(found) < length(ref) THEN 'out_of_range'
            ELSE 'ref_mismatch' END AS problem,
       if(length(found) = length(ref), found, NULL) AS genome_ref
FROM compared
WHERE found <> ref
