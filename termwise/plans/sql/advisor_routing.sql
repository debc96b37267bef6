SELECT pidm, deg_level, partnership, campus, program, min(rule_no) AS rule_no,
       coalesce(arg_min(advisor, rule_no), 'Unassigned') AS career_advisor
FROM ${rule_matches}
GROUP BY pidm, deg_level, partnership, campus, program
