SELECT *, row_number() OVER (ORDER BY pidm NULLS LAST, term_desc NULLS LAST) AS counter
FROM (SELECT deg_pidm AS pidm, nullif(deg_term_desc, '') AS term_desc, count(*) AS grad_count
      FROM graduation_table
      WHERE deg_term_code IN (SELECT term_code FROM ${term_calendar} WHERE is_reporting)
      GROUP BY ALL)
