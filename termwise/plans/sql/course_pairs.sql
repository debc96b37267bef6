WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY course) AS baskets
    FROM (SELECT DISTINCT pidm, term_code, subject || ' ' || course_number AS course
          FROM ${registrations}
          WHERE status = 'RE' AND pidm IS NOT NULL AND term_code IS NOT NULL AND course IS NOT NULL)
)
SELECT a.course AS course_a, b.course AS course_b, count(*) AS together,
       count(*) * (SELECT count(DISTINCT (pidm, term_code)) FROM items)
           / (a.baskets * b.baskets) AS lift
FROM items AS a JOIN items AS b USING (pidm, term_code)
WHERE a.course < b.course
GROUP BY a.course, b.course, a.baskets, b.baskets
