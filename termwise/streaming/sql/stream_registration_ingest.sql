SELECT CASE WHEN pidm IS NULL THEN 'null_pidm'
            WHEN (term_code IN (SELECT term_code FROM termcodes)) IS NOT TRUE THEN 'bad_term'
            WHEN subject IS NULL OR course_number IS NULL THEN 'no_course'
            WHEN activity_ts IS NULL THEN 'no_time'
            ELSE 'stored' END AS outcome,
       term_code, count(*) AS registrations,
       coalesce(sum("hours"), 0)::DECIMAL(19, 3) AS credit_hours
FROM (SELECT DISTINCT * FROM ${registrations})
GROUP BY outcome, term_code
