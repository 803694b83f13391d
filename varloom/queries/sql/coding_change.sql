-- uses: coding_edits
WITH cut AS (
    SELECT *, (low - 1) // 3 * 3 + 1 AS codon_start, original[(high + 2) // 3 * 3 + 1:] AS untouched,
           [left(s, length(s) - length(untouched))[codon_start:] FOR s IN [original, edited]] AS sides,
           -- The genetic code with codons in alphabetical order: AAA, AAC, ..., TTT.
           'KNKNTTTTRSRSIIMIQHQHPPPPRRRRLLLLEDEDAAAAGGGGVVVV*Y*YSSSS*CWCLFLF' AS code,
           [coalesce(nullif(array_to_string(
                [if(regexp_full_match(c, '[ACGT]{3}'),
                    code[16 * instr('ACGT', c[1]) + 4 * instr('ACGT', c[2]) + instr('ACGT', c[3]) - 20], 'X')
                 FOR c IN regexp_extract_all(side, '.{1,3}')], ''), ''), '-')
            FOR side IN sides] AS residues
    FROM coding_edits
)
SELECT chr, pos, ref, alt, transcript_id, sides[1] || '/' || coalesce(nullif(sides[2], ''), '-') AS codons,
       residues[1] || if(residues[1] = residues[2], '', '/' || residues[2]) AS amino_acids
FROM cut
