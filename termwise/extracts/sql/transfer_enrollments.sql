SELECT pidm, term_code, partnership
FROM ${enrollments} JOIN ${partnership_rules} USING (partnership)
WHERE is_transfer
