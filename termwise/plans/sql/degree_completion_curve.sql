WITH entries AS (
    SELECT pidm, term_code AS entry, bool_or(partnership = 'Pathways') IS TRUE AS pathways
    FROM ${enrollments}
    WHERE pidm IS NOT NULL AND level_code = 'UG' AND term_code IN ${elapsed_term_codes}
    GROUP BY pidm, term_code
    QUALIFY term_code = min(term_code) OVER (PARTITION BY pidm)
), students AS (
    SELECT pathways, award,
           (SELECT count(*) FROM ${elapsed_term_codes}
            WHERE term_code >= entry AND (award IS NULL OR term_code <= award)) AS duration
    FROM (SELECT *, (SELECT min(deg_term_code) FROM graduation_table
                     WHERE deg_pidm = pidm AND deg_term_code >= entry
                       AND deg_term_code IN ${elapsed_term_codes}) AS award
          FROM entries)
), steps AS (
    SELECT pathways, term_count::INT AS term_count, count(*) AS at_risk,
           count(award) FILTER (duration = term_count) AS graduates
    FROM (SELECT *, unnest(generate_series(1, duration)) AS term_count FROM students)
    GROUP BY pathways, term_count
)
SELECT *,
       1 - product(1 - graduates / at_risk) OVER (PARTITION BY pathways ORDER BY term_count)
           AS completed
FROM steps
