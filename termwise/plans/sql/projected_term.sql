SELECT DISTINCT stu_pidm AS pidm, p.*
FROM student_table
LEFT JOIN ${level_standing} AS s ON s.pidm = stu_pidm
JOIN ${credit_projections} AS p ON p.credits IS NOT DISTINCT FROM s.credits
