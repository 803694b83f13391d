-- uses: known_variant_matches
SELECT r.path, r.line_no, chr, pos, coalesce(string_agg(DISTINCT m.id, ';' ORDER BY m.id), r.id) AS id,
       count(DISTINCT m.id)::INTEGER AS n_ids
FROM read_vcf_records r
LEFT JOIN known_variant_matches m ON m.path = r.path AND m.line_no = r.line_no AND resource = 'dbsnp'
GROUP BY r.path, r.line_no, chr, pos, r.id
