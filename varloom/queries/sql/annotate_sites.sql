-- uses: predict_consequences, hgvs_substitutions, hgvs_coding_indels, annotate_frequencies, annotate_scores
-- uses: annotate_protein_changes
WITH pairs AS (
    SELECT * REPLACE (coalesce(transcript_id, '') AS transcript_id), transcript_id AS feature FROM overlap_transcripts
)
SELECT chr AS chrom, pos, NULL::VARCHAR AS id, ref, alt, consequence, symbol, gene_id AS gene, feature, biotype,
       exon, intron, hgvsc, hgvsp, cdna_position, cds_position, protein_position, amino_acids, codons,
       COLUMNS('^gnomad_'), max_af, clin_sig, cadd_phred, revel, polyphen, sift
FROM pairs
NATURAL JOIN (SELECT * REPLACE (coalesce(transcript_id, '') AS transcript_id) FROM predict_consequences)
NATURAL JOIN (SELECT * REPLACE (coalesce(transcript_id, '') AS transcript_id) FROM annotate_scores)
NATURAL JOIN annotate_frequencies
NATURAL LEFT JOIN transcript_coordinates
NATURAL LEFT JOIN coding_change
NATURAL LEFT JOIN (
    SELECT * FROM hgvs_substitutions
    UNION ALL BY NAME SELECT * FROM annotate_protein_changes NATURAL LEFT JOIN hgvs_coding_indels
)
