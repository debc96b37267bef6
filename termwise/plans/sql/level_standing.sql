SELECT lgpa_pidm AS pidm, lgpa_overall_earned AS credits,
       (lgpa_overall_gpa - lgpa_overall_gpa % 0.01)::DECIMAL(5, 2) AS gpa
FROM gpa_table
WHERE lgpa_level_code = 'UG'
