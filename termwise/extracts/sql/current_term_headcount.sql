SELECT ${current_term_code} AS current_term, count(DISTINCT pidm) AS students
FROM ${enrollments}
WHERE term_code = ${current_term_code}
