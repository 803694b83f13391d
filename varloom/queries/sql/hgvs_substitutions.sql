-- uses: coding_change
WITH exon_ends AS (
    SELECT transcript_id, part, arg_min(exon_place, step) AS first_place, arg_max(exon_place, step) AS last_place
    FROM transcript_bases
    WHERE exonic
    GROUP BY ALL
), junctions AS (
    SELECT transcript_id, part, last_place,
           lead(first_place) OVER (PARTITION BY transcript_id ORDER BY part) AS next_place
    FROM exon_ends
), described AS (
    SELECT *, (cds + 2) // 3 AS codon,
           coalesce(exon_place,
                    if(from_start <= from_end, last_place || '+' || from_start,
                       next_place || '-' || from_end)) AS place,
           [string_split('Ala Cys Asp Glu Phe Gly His Ile Lys Leu Met Asn Pro Gln Arg Ser Thr Val Trp Tyr Xaa Ter', ' ')
                [instr('ACDEFGHIKLMNPQRSTVWYX*', letter)] FOR letter IN string_split(amino_acids, '/')] AS residues
    FROM span_bases
    JOIN junctions USING (transcript_id, part)
    LEFT JOIN coding_change USING (chr, pos, ref, alt, transcript_id)
    WHERE regexp_full_match(ref || '>' || alt, '[ACGT]>[ACGT]') AND ref <> alt
)
SELECT chr, pos, ref, alt, transcript_id,
       transcript_id || if(zone = 'non_coding', ':n.', ':c.') || place
           || if(strand = -1, translate(ref || '>' || alt, 'ACGT', 'TGCA'), ref || '>' || alt) AS hgvsc,
       CASE WHEN len(residues) = 1 THEN 'p.' || residues[1] || codon || '='
            WHEN codon = 1 AND residues IS NOT NULL THEN 'p.Met1?'
            ELSE 'p.' || residues[1] || codon || residues[2] || if(residues[1] = 'Ter', 'extTer?', '') END AS hgvsp
FROM described
