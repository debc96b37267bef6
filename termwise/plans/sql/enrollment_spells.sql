WITH attended AS (
    SELECT pidm, term_code,
           term_no - lag(term_no) OVER (PARTITION BY pidm ORDER BY term_no) - 1 AS gap
    FROM (SELECT DISTINCT pidm, term_code FROM ${enrollments} WHERE pidm IS NOT NULL)
    JOIN (SELECT term_code, row_number() OVER (ORDER BY term_code) AS term_no
          FROM ${regular_term_codes}) USING (term_code)
)
SELECT pidm, spell_no::INT AS spell_no, min(term_code) AS first_term, max(term_code) AS last_term,
       count(*)::INT AS term_count, nullif(max(gap), 0)::INT AS gap_before
FROM (SELECT *, count(*) FILTER (gap IS DISTINCT FROM 0)
                    OVER (PARTITION BY pidm ORDER BY term_code) AS spell_no
      FROM attended)
GROUP BY pidm, spell_no
