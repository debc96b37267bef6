-- The held-out graduates' terms to the degree, as they were and by the flat rule.
SELECT pidm, term_code,
       (SELECT count(*) FROM termcodes AS t
        WHERE t.term_code > s.term_code AND t.term_code <= award_term)::INT AS actual_terms,
       greatest(ceil((180 - credits) / 15), 1)::INT AS rule_terms
FROM (SELECT pidm, term_code, max(credits) AS credits
      FROM ${snapshots} SEMI JOIN termcodes USING (term_code)
      WHERE level_code = 'UG' AND credits IS NOT NULL
      GROUP BY pidm, term_code) AS s
SEMI JOIN ${bachelor_enrollments} USING (pidm, term_code)
JOIN (SELECT deg_pidm AS pidm, min(deg_term_code) AS award_term
      FROM graduation_table WHERE deg_term_code IN (SELECT term_code FROM termcodes)
      GROUP BY deg_pidm) USING (pidm)
WHERE term_code < award_term AND award_term >= 202060
