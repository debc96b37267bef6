SELECT pidm, term_code AS termcode, program, prog_desc, major, campus, coach, partnership,
       level_code AS deg_level, college
FROM ${enrollments}
WHERE pidm IS NOT NULL AND term_code IS NOT NULL
QUALIFY rank() OVER (PARTITION BY pidm ORDER BY term_code DESC) = 1
