SELECT e.pidm, e.level_code, e.term_code, s.term_code AS snapshot_term,
       if(s.term_code IS NULL, NULL, coalesce(s.credits, 0))::DECIMAL(9, 3) AS credits
FROM (SELECT DISTINCT pidm, level_code, term_code FROM ${enrollments}
      WHERE pidm IS NOT NULL AND level_code IS NOT NULL AND term_code IS NOT NULL) AS e
LEFT JOIN ${snapshots} AS s
       ON s.pidm = e.pidm AND s.level_code = e.level_code AND s.term_code < e.term_code
QUALIFY row_number() OVER (PARTITION BY e.pidm, e.level_code, e.term_code
                           ORDER BY s.term_code DESC, coalesce(s.credits, 0) DESC) = 1
