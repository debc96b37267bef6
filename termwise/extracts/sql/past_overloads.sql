SELECT pidm, term_code, "hours"
FROM ${enrollments}
WHERE level_code = 'UG' AND term_code >= 202060 AND term_code < ${current_term_code}
  AND "hours" > 18
