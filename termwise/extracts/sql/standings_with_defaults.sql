SELECT lgpa_pidm AS pidm, if(lgpa_level_code <> '', lgpa_level_code, 'Unknown') AS level_code,
       coalesce(lgpa_overall_earned, 0)::DECIMAL(9, 3) AS credits
FROM gpa_table
