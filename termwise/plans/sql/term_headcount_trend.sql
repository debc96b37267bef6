WITH counts AS (
    SELECT term_code, level_code, campus, count(DISTINCT pidm) AS students,
           count(DISTINCT pidm) FILTER (category = 'New') AS new_students
    FROM ${enrollments} SEMI JOIN termcodes USING (term_code)
    WHERE pidm IS NOT NULL
    GROUP BY term_code, level_code, campus
)
SELECT c.*, coalesce(p.students, 0) AS prior_year_students,
       (c.students - p.students) / p.students AS growth
FROM counts AS c
LEFT JOIN counts AS p ON p.term_code = c.term_code - 100
      AND p.level_code IS NOT DISTINCT FROM c.level_code AND p.campus IS NOT DISTINCT FROM c.campus
