-- uses: overlap_transcripts
WITH per_variant AS (
    SELECT chr, pos, ref, alt, max(nullif(cadd_phred, 'NaN')) AS cadd_phred
    FROM known_variants
    WHERE resource = 'cadd'
    GROUP BY ALL
), per_transcript AS (
    SELECT DISTINCT ON (chr, pos, ref, alt, transcript_id)
           chr, pos, ref, alt, transcript_id, nullif(revel, 'NaN') AS score, polyphen, sift
    FROM known_variants
    WHERE resource = 'protein_scores'
    ORDER BY score DESC, polyphen, sift
)
SELECT chr, pos, ref, alt, transcript_id, cadd_phred, score AS revel, polyphen, sift
FROM overlap_transcripts
LEFT JOIN per_variant USING (chr, pos, ref, alt)
LEFT JOIN per_transcript USING (chr, pos, ref, alt, transcript_id)
