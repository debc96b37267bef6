WITH students AS (
    SELECT DISTINCT pidm, level_code, term_code,
           (SELECT min(deg_term_code) FROM graduation_table
            WHERE deg_pidm = pidm AND deg_term_code >= 201810) AS award
    FROM ${enrollments}
    WHERE term_code = 201810 AND level_code = 'UG' AND degree IN ('BA', 'BS') AND pidm IS NOT NULL
)
SELECT pidm, coalesce(credits, 0) AS credits,
       NOT coalesce(award < 201830, false)
       AND NOT EXISTS (FROM enrollment_table
                       WHERE enr_pidm = pidm AND enr_term_code = 201830) AS stopped_out,
       (SELECT nullif(count(*), 0) FROM termcodes AS t
        WHERE t.term_code BETWEEN 201810 AND award) AS actual_terms
FROM students JOIN ${credits_at_term_start} USING (pidm, level_code, term_code)
