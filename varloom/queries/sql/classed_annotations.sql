SELECT * RENAME (chrom AS chr),
       CASE WHEN regexp_matches(consequence, '(?s)stop.gained|frameshift|splice.acceptor|splice.donor')
                THEN 'high_impact'
            WHEN regexp_matches(consequence, 'missense|inframe') THEN 'moderate_impact'
            WHEN regexp_matches(consequence, 'synonymous|intron') THEN 'low_impact' END AS impact
FROM annotations
