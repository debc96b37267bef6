SELECT pidm, term_code, partnership
FROM ${enrollments}
WHERE partnership NOT IN (SELECT partnership FROM ${partnership_rules} WHERE is_transfer)
