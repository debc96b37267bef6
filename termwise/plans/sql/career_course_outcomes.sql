WITH listed AS (
    FROM ${enrollments} WHERE pidm IS NOT NULL AND term_code IN (SELECT term_code FROM termcodes)
), cases AS MATERIALIZED (
    SELECT c.pidm, c.term_code, c.program, floor(o.credits / 45) AS band,
           (SELECT min(r.term_code) FROM ${registrations} AS r
            WHERE r.pidm = c.pidm AND r.status = 'RE' AND r.subject = 'CAR'
              AND r.course_number = '218'
              AND r.term_code IN (SELECT term_code FROM termcodes)) AS first_taken,
           EXISTS (FROM listed AS e WHERE e.pidm = c.pidm AND e.term_code >= c.term_code + 100)
           OR EXISTS (FROM graduation_table
                      WHERE deg_pidm = c.pidm AND deg_term_code >= c.term_code
                        AND deg_term_code IN (SELECT term_code FROM termcodes)) AS persists
    FROM (SELECT DISTINCT pidm, level_code, term_code, program FROM listed
          WHERE level_code = 'UG' AND term_code <= 202010 AND program IS NOT NULL) AS c
    JOIN ${credits_at_term_start} AS o USING (pidm, level_code, term_code)
), takers AS (
    SELECT t.program, t.persists,
           (SELECT avg(p.persists::INT) FROM cases AS p
            WHERE p.term_code = t.term_code AND p.program = t.program
              AND p.band IS NOT DISTINCT FROM t.band
              AND (p.first_taken IS NULL OR p.first_taken > p.term_code)) AS peers_persisting
    FROM cases AS t
    WHERE t.first_taken = t.term_code
)
SELECT program, count(*) AS takers, count(peers_persisting) AS "matched",
       avg(persists::INT) FILTER (peers_persisting IS NOT NULL) AS taker_rate,
       avg(peers_persisting) AS peer_rate
FROM takers
GROUP BY program
