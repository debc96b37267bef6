-- The held-out members, with the supplied year where that is a valid one.
SELECT DISTINCT hp3_pidm AS pidm, hp3_term_code AS term_code, year_code AS known_year
FROM hp3_table
LEFT JOIN pathways_years AS y ON y.pidm = hp3_pidm AND y.term_code = hp3_term_code
      AND year_code IN ('Y1', 'Y2', 'Y3', 'Y4', 'Y5', 'Y6', 'Y7+')
WHERE hp3_pidm IS NOT NULL
  AND hp3_term_code IN (SELECT t.term_code FROM termcodes AS t WHERE t.term_code >= 202090)
