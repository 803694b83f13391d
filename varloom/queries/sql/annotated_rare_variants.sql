-- uses: rare_variants, classed_annotations
SELECT r.* EXCLUDE (gnomad_ac, gnomad_an, gnomad_nhomalt),
       consequence, symbol AS gene_symbol, gene AS gene_id, feature AS transcript_id, biotype, hgvsc, hgvsp,
       protein_position, amino_acids, cadd_phred, revel, polyphen, sift, clin_sig AS clinvar_significance,
       coalesce(impact, 'modifier') AS consequence_impact
FROM rare_variants r
LEFT JOIN classed_annotations USING (chr, pos, ref, alt)
