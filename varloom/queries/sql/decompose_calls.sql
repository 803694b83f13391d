-- uses: vcf_alleles, read_vcf_calls
SELECT path, line_no, alt_index, sample_no, sample_id, chr, pos, ref, alt,
       array_to_string([part[1] || CASE part[2:] WHEN '0' THEN '0' WHEN alt_index::VARCHAR THEN '1' ELSE '.' END
                        FOR part IN regexp_extract_all('/' || gt, '[/|][^/|]*')], '')[2:] AS gt,
       if(len(ad) > alt_index, [ad[1], ad[alt_index + 1]], NULL) AS ad, dp, gq,
       if(len(pl) > t + alt_index, [pl[1], pl[t + 1], pl[t + alt_index + 1]], NULL) AS pl
FROM (SELECT *, alt_index * (alt_index + 1) // 2 AS t FROM vcf_alleles)
JOIN read_vcf_calls USING (path, line_no, chr, pos)
