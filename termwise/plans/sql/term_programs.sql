SELECT pidm, term_code, min(program) AS program
FROM ${enrollments}
WHERE pidm IS NOT NULL AND term_code IS NOT NULL AND program IS NOT NULL
GROUP BY pidm, term_code
