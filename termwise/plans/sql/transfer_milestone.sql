SELECT DISTINCT pidm, partnership, if(is_transfer, milestone, NULL) AS transfer_ms
FROM ${latest_enrollment}
LEFT JOIN ${partnership_rules} USING (partnership)
LEFT JOIN (SELECT pidm, if(count(*) > 1, 'Ambiguous', min(milestone)) AS milestone
           FROM ${program_milestone} GROUP BY pidm) USING (pidm)
