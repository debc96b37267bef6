SELECT *, (SELECT count(DISTINCT enr_pidm) FROM enrollment_table
           WHERE enr_term_code = term_code) AS students
FROM ${term_calendar}
