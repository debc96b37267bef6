SELECT pidm, term_code, try_cast((term_code::VARCHAR)[1:4] AS INT) AS calendar_year,
       try_cast((term_code::VARCHAR)[5:6] AS INT) AS season
FROM ${enrollments}
