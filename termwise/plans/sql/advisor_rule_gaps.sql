SELECT deg_level, partnership, campus, program, count(*) AS students
FROM ${advisor_routing} SEMI JOIN ${active_cohort} USING (pidm)
WHERE rule_no IS NULL
GROUP BY deg_level, partnership, campus, program
