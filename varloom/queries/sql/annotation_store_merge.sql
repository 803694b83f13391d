-- uses: split_csq
SELECT *, 'new' AS origin FROM split_csq
UNION ALL
SELECT *, 'kept' FROM annotations ANTI JOIN split_csq USING (chrom, pos, ref, alt)
