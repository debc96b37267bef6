SELECT DISTINCT pidm, partnership, s.credits,
       coalesce(
           if(candidates > 1, 'Ambiguous', answer),
           if(regular_term || any_term IS NULL, 'N/A', NULL),
           if(partnership = 'Pathways', regular_term, if(is_transfer, any_term, NULL))
               || ' Estimated',
           'Missed'
       ) AS graduation
FROM ${latest_enrollment}
LEFT JOIN ${partnership_rules} USING (partnership)
LEFT JOIN ${graduation_lookups} USING (pidm)
LEFT JOIN ${level_standing} AS s USING (pidm)
JOIN ${credit_projections} AS p ON p.credits IS NOT DISTINCT FROM s.credits
