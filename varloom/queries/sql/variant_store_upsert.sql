SELECT DISTINCT ON (chr, pos, ref, alt, sample_id) chr, pos, ref, alt, sample_id, filter, gt, ad, dp, gq, lad, import_id
FROM genotypes
ORDER BY imported_at DESC, import_id DESC, gq DESC, dp DESC, lad DESC, gt DESC, filter DESC, ad DESC
