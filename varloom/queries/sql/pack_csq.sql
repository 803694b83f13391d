WITH texts AS (
    SELECT chrom, pos, id, ref, alt,
           [if(isfinite(x), try_cast(x::VARCHAR AS DECIMAL(38, 8))::VARCHAR, NULL) FOR x IN [
               gnomad_af, gnomad_afr_af, gnomad_amr_af, gnomad_eas_af, gnomad_nfe_af, gnomad_sas_af, max_af,
               cadd_phred, revel]] AS numbers,
           [consequence, symbol, gene, feature, biotype, exon, intron, hgvsc, hgvsp, cdna_position, cds_position,
            protein_position, amino_acids, codons]
           || numbers[:7] || [clin_sig] || numbers[8:] || [polyphen, sift] AS fields
    FROM annotations
), entries AS (
    SELECT *, array_to_string([
        replace(replace(regexp_replace(regexp_replace(coalesce(f, ''), '[,|]', '&', 'g'), '[ \t\r\n]', '_', 'g'),
                ';', '%3B'), '=', '%3D') FOR f IN fields], '|') AS entry
    FROM texts
)
SELECT chrom, pos, min(id) AS id, ref, alt, count(DISTINCT entry) AS n_entries,
       string_agg(DISTINCT entry, ',' ORDER BY entry) AS csq
FROM entries
GROUP BY ALL
