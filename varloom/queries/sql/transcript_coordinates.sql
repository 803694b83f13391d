-- uses: span_bases
WITH spans AS (
    SELECT chr, pos, ref, alt, transcript_id,
           if(count(DISTINCT part) = 1 AND bool_and(exonic), min(part) || '/' || min(n_exons), NULL) AS exon,
           if(NOT bool_or(exonic), min(part) || '/' || (min(n_exons) - 1), NULL) AS intron,
           list([cdna, cds, (cds + 2) // 3] ORDER BY step) AS numbers
    FROM span_bases
    GROUP BY chr, pos, ref, alt, transcript_id
), written AS (
    SELECT *, [numbers[1][i] || if(numbers[1][i] = numbers[-1][i], '', '-' || numbers[-1][i])
               FOR i IN [1, 2, 3]] AS texts
    FROM spans
)
SELECT * EXCLUDE (numbers, texts), texts[1] AS cdna_position, texts[2] AS cds_position, texts[3] AS protein_position
FROM written
