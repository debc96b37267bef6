SELECT pidm, term_code, status, "hours"
FROM ${enrollments}
WHERE category = 'New' AND pidm IS NOT NULL AND (status <> 'DS' OR "hours" < 6)
