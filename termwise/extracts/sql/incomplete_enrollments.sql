SELECT pidm, term_code, program, coach, "hours"
FROM ${enrollments}
WHERE program IS NULL OR coach IS NULL OR "hours" IS NULL
