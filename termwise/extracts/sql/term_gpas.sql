SELECT tgpa_pidm AS pidm, tgpa_term_code AS term_code,
       (tgpa_term_gpa - tgpa_term_gpa % 0.01)::DECIMAL(5, 2) AS term_gpa
FROM gpa_term_table
