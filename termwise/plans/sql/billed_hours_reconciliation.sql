WITH billed AS (
    SELECT pidm, term_code, max(coalesce("hours", 0))::DECIMAL(9, 3) AS billed_hours
    FROM ${enrollments}
    GROUP BY pidm, term_code
), registered AS (
    SELECT pidm, term_code, sum(course_hours)::DECIMAL(19, 3) AS registered_hours
    FROM (SELECT pidm, term_code, max(coalesce("hours", 0)) AS course_hours
          FROM ${registrations} WHERE status = 'RE'
          GROUP BY pidm, term_code, subject, course_number)
    GROUP BY pidm, term_code
)
SELECT *,
       CASE WHEN billed_hours IS NULL THEN 'not_enrolled'
            WHEN registered_hours IS NULL THEN 'no_courses'
            WHEN billed_hours > registered_hours THEN 'overbilled'
            ELSE 'underbilled' END AS finding
FROM billed FULL JOIN registered USING (pidm, term_code)
WHERE pidm IS NOT NULL AND term_code IS NOT NULL AND billed_hours IS DISTINCT FROM registered_hours
