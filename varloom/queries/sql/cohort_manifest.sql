SELECT replace(regexp_extract(path, '([^/]*)\.gz$', 1), '.g.vcf', '') AS sample_id,
       path AS gvcf,
       path || '.tbi' AS gvcf_index
FROM stored_files
WHERE starts_with(path, 'gvcfs/') AND ends_with(path, '.g.vcf.gz')
