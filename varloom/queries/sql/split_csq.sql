-- uses: vcf_data_lines, read_vcf_headers
WITH pieces AS (
    SELECT f, [replace(lower(name), 'gnomade_', 'gnomad_') FOR name IN csq_fields] AS names,
           unnest(string_split([e[5:] FOR e IN string_split(f[8], ';') IF starts_with(e, 'CSQ=')][1], ',')) AS piece
    FROM vcf_data_lines JOIN read_vcf_headers USING (path)
    WHERE reason IS NULL AND starts_with(path, 'annotated/')
), typed AS (
    SELECT f,
           [nullif(nullif(string_split(piece, '|')[list_position(names, name)], ''), '.') FOR name IN [
               'consequence', 'symbol', 'gene', 'feature', 'biotype', 'exon', 'intron', 'hgvsc', 'hgvsp',
               'cdna_position', 'cds_position', 'protein_position', 'amino_acids', 'codons', 'gnomad_af',
               'gnomad_afr_af', 'gnomad_amr_af', 'gnomad_eas_af', 'gnomad_nfe_af', 'gnomad_sas_af', 'max_af',
               'clin_sig', 'cadd_phred', 'revel', 'polyphen', 'sift']] AS t,
           [if(regexp_full_match(x, '[-+.0-9eE]+') AND isfinite(try_cast(x AS DOUBLE)), try_cast(x AS DOUBLE), NULL)
            FOR x IN t] AS n
    FROM pieces
    WHERE piece <> ''
)
SELECT f[1] AS chrom, f[2]::BIGINT AS pos, nullif(f[3], '.') AS id, upper(f[4]) AS ref,
       if(f[5] = '.', '', upper(f[5])) AS alt,
       t[1] AS consequence, t[2] AS symbol, t[3] AS gene, t[4] AS feature, t[5] AS biotype, t[6] AS exon,
       t[7] AS intron, t[8] AS hgvsc, t[9] AS hgvsp, t[10] AS cdna_position, t[11] AS cds_position,
       t[12] AS protein_position, t[13] AS amino_acids, t[14] AS codons, n[15] AS gnomad_af, n[16] AS gnomad_afr_af,
       n[17] AS gnomad_amr_af, n[18] AS gnomad_eas_af, n[19] AS gnomad_nfe_af, n[20] AS gnomad_sas_af,
       n[21] AS max_af, t[22] AS clin_sig, n[23] AS cadd_phred, n[24] AS revel, t[25] AS polyphen, t[26] AS sift
FROM typed
