-- The catalogue rows that equal an allele of a VCF record once its shared last bases are dropped.
-- uses: vcf_alleles
SELECT path, line_no, resource, k.id
FROM (
    SELECT *, len([n FOR n IN range(1, least(length(ref), length(alt))) IF ref[-n:] = alt[-n:]]) AS padding
    FROM vcf_alleles
) a
JOIN known_variants k
  ON k.chr = a.chr AND k.pos = a.pos AND k.ref = a.ref[:-padding - 1] AND k.alt = a.alt[:-padding - 1]
