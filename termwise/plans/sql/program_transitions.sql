SELECT from_program, to_program, count(*) AS moves, count(DISTINCT pidm) AS students,
       count(*) / sum(count(*)) OVER (PARTITION BY from_program) AS "share"
FROM (SELECT pidm, program AS from_program,
             lead(program) OVER (PARTITION BY pidm ORDER BY term_code) AS to_program
      FROM ${term_programs})
WHERE from_program <> to_program
GROUP BY from_program, to_program
