-- uses: rare_variants, classed_annotations
SELECT DISTINCT chr, pos, ref, alt, allele_count, is_novel
FROM rare_variants ANTI JOIN classed_annotations USING (chr, pos, ref, alt)
