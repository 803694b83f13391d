-- Every trio at every called site where all three have a genotype, judged by listing all that the parents can pass on.
WITH gvcf_records AS (FROM family_gvcf_records), calls AS MATERIALIZED (
    SELECT *, string_split(gt, '/') AS alleles FROM {joint_sample_calls} WHERE gt <> './.'
)
SELECT s.cohort, p.sample_id, mother, father, s.chr, s.pos, ref, alts, filter,
       c.gt AS child_gt, m.gt AS mother_gt, f.gt AS father_gt, least(c.gq, m.gq, f.gq) AS min_gq,
       [c.ad, m.ad, f.ad] AS depths,
       list_contains(
           if(s.chr = 'chrX' AND sex IS NOT DISTINCT FROM 'male',
              [[egg, egg] FOR egg IN m.alleles],
              flatten([[list_sort([egg, sperm]) FOR sperm IN f.alleles] FOR egg IN m.alleles])),
           list_sort(c.alleles)) AS is_explained
FROM {joint_genotyping_hard_filter} s
JOIN calls c ON (c.cohort, c.chr, c.pos) = (s.cohort, s.chr, s.pos)
JOIN pedigree p ON p.sample_id = c.sample_id
JOIN calls m ON (m.cohort, m.chr, m.pos, m.sample_id) = (s.cohort, s.chr, s.pos, mother)
JOIN calls f ON (f.cohort, f.chr, f.pos, f.sample_id) = (s.cohort, s.chr, s.pos, father)
WHERE len(list_distinct([p.sample_id, mother, father])) = 3
