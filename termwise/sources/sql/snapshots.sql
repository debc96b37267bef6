SELECT tgpa_pidm AS pidm, nullif(tgpa_level_code, '') AS level_code, tgpa_term_code AS term_code,
       tgpa_cumulative_hrs_earned AS credits
FROM gpa_term_table
