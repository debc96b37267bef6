SELECT DISTINCT pidm, term_code
FROM ${enrollments}
WHERE term_code IS NOT NULL
  AND pidm NOT IN (SELECT hp3_pidm FROM hp3_table WHERE hp3_term_code = term_code)
