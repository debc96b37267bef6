WITH students AS (
    SELECT pidm, term_code,
           min(if(category = 'New', 1, if(coalesce(credits, 0) + "hours" >= 180, 2, 3))) AS kind
    FROM ${bachelor_enrollments} JOIN ${credits_at_term_start} USING (pidm, level_code, term_code)
    WHERE status = 'DS' AND term_code IN (SELECT term_code FROM termcodes)
      AND NOT EXISTS (FROM hp3_table WHERE hp3_pidm = pidm AND hp3_term_code = term_code)
    GROUP BY pidm, term_code
)
SELECT term_code, count(*) FILTER (kind = 1) AS first_term,
       count(*) FILTER (kind = 2) AS graduating,
       count(*) FILTER (kind = 3) AS mid_program
FROM students
GROUP BY term_code
