-- uses: reliable_calls
SELECT chr, pos, ref, alt, sample_id, if(max(copies) = 2, 'hom', 'het') AS zygosity
FROM reliable_calls
WHERE copies > 0
GROUP BY ALL
