SELECT term_acyr_code AS academic_year, pidm, term_code, program
FROM ${enrollments} JOIN termcodes USING (term_code)
WHERE term_acyr_code = (SELECT report_year FROM settings)
