WITH attended AS (
    SELECT DISTINCT pidm, term_code FROM ${enrollments}
    WHERE pidm IS NOT NULL AND term_code IN ${elapsed_term_codes}
), followed AS (
    SELECT cohort_term, t.term_code,
           CASE WHEN EXISTS (FROM graduation_table WHERE deg_pidm = s.pidm
                             AND deg_term_code BETWEEN cohort_term AND t.term_code
                             AND deg_term_code IN (SELECT term_code FROM termcodes))
                THEN 'graduated'
                WHEN EXISTS (FROM attended AS a
                             WHERE a.pidm = s.pidm AND a.term_code = t.term_code)
                THEN 'enrolled'
                ELSE 'absent' END AS state
    FROM (SELECT pidm, min(term_code) AS cohort_term FROM attended GROUP BY pidm) AS s
    JOIN ${elapsed_term_codes} AS t ON t.term_code >= cohort_term
)
SELECT cohort_term, term_code, count(*) AS cohort_size,
       count(*) FILTER (state = 'graduated') AS graduated,
       count(*) FILTER (state = 'enrolled') AS enrolled,
       count(*) FILTER (state = 'absent') AS absent,
       (graduated + enrolled) / cohort_size AS retention
FROM followed
GROUP BY cohort_term, term_code
