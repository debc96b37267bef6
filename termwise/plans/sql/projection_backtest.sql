WITH awards AS (
    SELECT deg_pidm AS pidm, min(deg_term_code) AS award_term
    FROM graduation_table JOIN termcodes ON term_code = deg_term_code
    GROUP BY deg_pidm
), closing AS (
    SELECT pidm, term_code, max(coalesce(credits, 0)) AS credits
    FROM ${snapshots} SEMI JOIN termcodes USING (term_code)
    WHERE level_code = 'UG'
    GROUP BY pidm, term_code
), cases AS (
    SELECT pathways, ceil((180 - credits) / 15)::INT AS predicted_terms,
           (SELECT count(*) FROM termcodes AS t
            WHERE t.term_code BETWEEN e.term_code AND award_term
              AND (NOT pathways OR t.term_code IN ${regular_term_codes})) AS actual
    FROM (SELECT pidm, term_code, bool_or(partnership = 'Pathways') IS TRUE AS pathways
          FROM ${bachelor_enrollments} SEMI JOIN termcodes USING (term_code)
          GROUP BY pidm, term_code) AS e
    ASOF JOIN closing AS c ON c.pidm = e.pidm AND c.term_code < e.term_code
    JOIN awards AS a ON a.pidm = e.pidm
    WHERE e.term_code <= award_term AND credits < 180
)
SELECT pathways, predicted_terms, count(*) AS cases,
       count(*) FILTER (actual <= predicted_terms) AS on_time,
       avg(actual - predicted_terms) AS mean_error
FROM cases
GROUP BY pathways, predicted_terms
