SELECT pidm, term_code, partnership, nullif(year_code, '') AS year_code
FROM ${enrollments} LEFT JOIN pathways_years USING (pidm, term_code)
