WITH RECURSIVE programs AS ${term_programs},
base AS (SELECT pidm, program AS origin FROM programs WHERE term_code = ${current_term_code} - 100),
present AS (SELECT pidm, program FROM programs WHERE term_code = ${current_term_code}),
flows AS (
    SELECT program, origin, count(*) AS students,
           (SELECT count(*) FROM base WHERE origin = b.origin) AS origin_size
    FROM present LEFT JOIN base AS b USING (pidm)
    GROUP BY program, origin
), projected AS (
    SELECT program, 0 AS years_ahead, count(*)::DOUBLE AS headcount FROM present GROUP BY program
    UNION ALL
    SELECT f.program, years_ahead + 1,
           sum(if(origin IS NULL, students, headcount * students / origin_size))
    FROM flows AS f JOIN projected AS p ON p.program = coalesce(origin, f.program)
    WHERE years_ahead < 5
    GROUP BY f.program, years_ahead
)
SELECT * FROM projected
