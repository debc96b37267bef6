SELECT pidm, max("hours") FILTER (distance = 0) AS hours_now,
       max("hours") FILTER (distance = 100) AS hours_year_ago
FROM (SELECT *, ${current_term_code} - term_code AS distance FROM ${enrollments})
WHERE pidm IS NOT NULL AND distance IN (0, 100)
GROUP BY pidm
HAVING count(DISTINCT distance) = 2
