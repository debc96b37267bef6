SELECT pidm, min(term_code) AS termcode
FROM ${bachelor_enrollments}
WHERE status = 'DW' AND ${current_term_code} - term_code BETWEEN 1 AND 100
GROUP BY pidm
