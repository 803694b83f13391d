-- uses: coding_edits
WITH translated AS (
    SELECT chr, pos, ref, alt, transcript_id,
           -- The genetic code with codons in alphabetical order: AAA, AAC, ..., TTT.
           'KNKNTTTTRSRSIIMIQHQHPPPPRRRRLLLLEDEDAAAAGGGGVVVV*Y*YSSSS*CWCLFLF' AS code,
           string_split('Ala Cys Asp Glu Phe Gly His Ile Lys Leu Met Asn Pro Gln Arg Ser Thr Val Trp Tyr Ter', ' ')
               AS names,
           [[if(regexp_full_match(c, '[ACGT]{3}'),
                names[instr('ACDEFGHIKLMNPQRSTVWY*',
                            code[16 * instr('ACGT', c[1]) + 4 * instr('ACGT', c[2]) + instr('ACGT', c[3]) - 20])],
                'Xaa')
             FOR c IN regexp_extract_all(bases, '.{3}')]
            FOR bases IN [original, edited]] AS proteins
    FROM coding_edits
    WHERE length(ref) > 1 OR length(alt) > 1
), compared AS (
    SELECT *, [n FOR n IN generate_series(1, len(before)) IF before[n] IS DISTINCT FROM after[n]][1] AS first
    FROM (SELECT *, proteins[1] AS before, proteins[2] AS after FROM translated)
), trimmed AS (
    SELECT *, before[first:len(before) - shared] AS lost, after[first:len(after) - shared] AS uncut,
           uncut[:coalesce(list_position(uncut, 'Ter'), len(uncut))] AS added, before[first] || first AS residue
    FROM (
        SELECT *, len([n FOR n IN generate_series(1, least(len(before), len(after)) - first + 1)
                       IF before[-n:] = after[-n:]]) AS shared
        FROM compared
    )
)
SELECT chr, pos, ref, alt, transcript_id, 'p.' || CASE
    WHEN first IS NULL THEN '='
    WHEN first > len(after) THEN '?'
    WHEN first = 1 THEN 'Met1?'
    WHEN before[first] = 'Ter' THEN residue || after[first] || 'extTer?'
    WHEN after[first] = 'Ter' THEN residue || 'Ter'
    WHEN (length(alt) - length(ref)) % 3 <> 0
        THEN residue || after[first] || 'fsTer' || coalesce(list_position(after[first:], 'Ter')::VARCHAR, '?')
    WHEN len(lost) = 1 AND len(added) = 1 THEN residue || added[1]
    WHEN len(lost) > 0 THEN residue || if(len(lost) > 1, '_' || lost[-1] || (first + len(lost) - 1), '')
        || if(len(added) = 0, 'del', 'delins' || array_to_string(added, ''))
    WHEN first > len(added) AND before[first - len(added):first - 1] = added
        THEN if(len(added) > 1, added[1] || (first - len(added)) || '_', '') || added[-1] || (first - 1) || 'dup'
    ELSE before[first - 1] || (first - 1) || '_' || residue || 'ins' || array_to_string(added, '')
END AS hgvsp
FROM trimmed
