WITH students AS (
    SELECT pidm, bool_or(partnership = 'Pathways') IS TRUE AS pathways,
           coalesce(max(credits), 0) AS credits
    FROM ${current_undergraduates} LEFT JOIN ${level_standing} USING (pidm)
    GROUP BY pidm
), positions AS (
    SELECT term_code, unnest([true, false]) AS pathways,
           unnest([regular_counter, all_counter]) AS counter
    FROM ${term_calendar}
)
SELECT credit_load, term_code, count(*) AS students
FROM (SELECT *, unnest([9, 12, 15, 18]) AS credit_load FROM students WHERE credits < 180) AS s
LEFT JOIN positions AS p
       ON p.pathways = s.pathways AND counter = ceil((180 - credits) / credit_load)
GROUP BY credit_load, term_code
