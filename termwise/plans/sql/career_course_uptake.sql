SELECT e.term_code, program,
       count(DISTINCT e.pidm) AS students,
       count(DISTINCT e.pidm) FILTER (r.term_code = e.term_code) AS taking,
       count(DISTINCT e.pidm) FILTER (r.term_code <= e.term_code) AS taken,
       taken / students AS uptake
FROM ${enrollments} AS e
LEFT JOIN ${career_registrations} AS r ON r.pidm = e.pidm AND r.status = 'RE'
WHERE e.pidm IS NOT NULL AND e.term_code IS NOT NULL
GROUP BY e.term_code, program
