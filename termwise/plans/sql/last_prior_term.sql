SELECT pidm, max(term_code) AS termcode
FROM ${bachelor_enrollments}
WHERE status = 'DS' AND term_code < ${current_term_code}
GROUP BY pidm
