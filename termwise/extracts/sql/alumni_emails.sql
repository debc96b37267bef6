SELECT DISTINCT pidm, email
FROM ${student_contact}
WHERE email IS NOT NULL AND pidm IN (SELECT deg_pidm FROM graduation_table)
