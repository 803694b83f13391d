-- Each coding variant with the whole coding sequence before and after it.
-- uses: transcript_coordinates
WITH placed AS (
    SELECT c.chr, c.pos, c.ref, c.alt, transcript_id, upper(cds_seq) AS original, shared = length(c.ref) AS inserts,
           string_split(cds_position, '-')[1]::INTEGER AS low, string_split(cds_position, '-')[-1]::INTEGER AS high,
           if(strand = -1, reverse(translate(c.alt[shared + 1:], 'ACGT', 'TGCA')), c.alt[shared + 1:]) AS added
    FROM transcript_coordinates c
    JOIN store_sites USING (chr, pos, ref, alt)
    JOIN transcripts USING (transcript_id)
    WHERE exon IS NOT NULL AND cds_position IS NOT NULL AND c.ref <> c.alt
      AND regexp_full_match(c.ref || ' ' || c.alt, '[ACGTN]+ [ACGTN]+')
)
SELECT *, if(inserts, left(original, low) || added || original[high:],
             left(original, low - 1) || added || original[high + 1:]) AS edited
FROM placed
WHERE high <= length(original)
