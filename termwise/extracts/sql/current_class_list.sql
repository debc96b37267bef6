SELECT DISTINCT pidm, id, program, campus
FROM ${student_contact} JOIN ${enrollments} USING (pidm)
WHERE term_code = ${current_term_code}
