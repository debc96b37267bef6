WITH calendar AS (
    SELECT term_code, coalesce(term_acyr_code, (term_code + 10) // 100) AS academic_year
    FROM termcodes
), seen AS (
    SELECT pidm, term_code, academic_year, listed
    FROM (SELECT pidm, term_code, false AS listed FROM ${enrollments}
          UNION SELECT hp3_pidm, hp3_term_code, true FROM hp3_table)
    JOIN calendar USING (term_code)
), counted AS (
    SELECT m.pidm, m.term_code, m.academic_year - min(s.academic_year) + 1 AS year_no
    FROM seen AS m JOIN seen AS s ON s.pidm = m.pidm AND s.term_code <= m.term_code
    WHERE m.listed
    GROUP BY m.pidm, m.term_code, m.academic_year
)
SELECT pidm, term_code, if(year_no >= 7, 'Y7+', 'Y' || year_no) AS year_code FROM counted
