SELECT pidm, min(term_code) AS entry_term
FROM ${enrollments}
WHERE pidm IS NOT NULL AND term_code IS NOT NULL
GROUP BY pidm
