WITH mentions(origin, pidm, term_code) AS (
    SELECT 'enrollment', enr_pidm, enr_term_code FROM enrollment_table
    UNION SELECT 'registration', reg_pidm, reg_term_code FROM registration_table
    UNION SELECT 'snapshot', tgpa_pidm, tgpa_term_code FROM gpa_term_table
    UNION SELECT 'member', hp3_pidm, hp3_term_code FROM hp3_table
    UNION SELECT 'application', dap_pidm, dap_term_code FROM degree_apps
    UNION SELECT 'award', deg_pidm, deg_term_code FROM graduation_table
), pairs AS (
    SELECT pidm, term_code, list(origin) AS origins FROM mentions
    WHERE pidm IS NOT NULL AND term_code IN (SELECT term_code FROM termcodes)
    GROUP BY pidm, term_code
), shown AS (
    FROM ${enrollments}
    QUALIFY row_number() OVER (
        PARTITION BY pidm, term_code
        ORDER BY "hours" DESC NULLS LAST, program NULLS LAST, campus NULLS LAST) = 1
), taken AS (
    SELECT pidm, term_code, count(DISTINCT (subject, course_number)) AS courses,
           bool_or(subject = 'CAR' AND course_number = '218') AS career
    FROM ${registrations}
    WHERE status = 'RE' AND subject IS NOT NULL AND course_number IS NOT NULL
    GROUP BY pidm, term_code
)
SELECT p.pidm, p.term_code, list_contains(origins, 'enrollment') AS enrolled, program, campus,
       "hours" AS billed_hours, coalesce(courses, 0) AS courses, if(career, 'Yes', 'No') AS car_218,
       (SELECT coalesce(s.credits, 0) FROM ${snapshots} AS s
        WHERE s.pidm = p.pidm AND s.level_code = 'UG' AND s.term_code <= p.term_code
          AND s.term_code IN (SELECT term_code FROM termcodes)
        ORDER BY s.term_code DESC, 1 DESC LIMIT 1)::DECIMAL(9, 3) AS credits,
       list_contains(origins, 'member') AS pathways_member,
       list_contains(origins, 'application') AS applied,
       list_contains(origins, 'award') AS graduated
FROM pairs AS p
LEFT JOIN shown USING (pidm, term_code)
LEFT JOIN taken USING (pidm, term_code)
