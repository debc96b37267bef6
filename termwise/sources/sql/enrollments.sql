SELECT enr_pidm AS pidm,
       enr_term_code AS term_code,
       nullif(enr_term_desc, '') AS term_desc,
       nullif(enr_category_code, '') AS category,
       enr_hours_bill AS "hours",
       nullif(enr_nds_code, '') AS status,
       nullif(enr_level_code, '') AS level_code,
       nullif(enr_degree_code, '') AS degree,
       nullif(enr_program_code, '') AS program,
       nullif(enr_program_desc, '') AS prog_desc,
       nullif(enr_major_desc, '') AS major,
       nullif(enr_campus_code, '') AS campus,
       nullif(enr_advisor, '') AS coach,
       CASE WHEN corrected AND enr_partnership_type = 'Non-partnership' THEN 'Non-Partnership'
            WHEN corrected AND enr_partnership_type = 'Helix online' THEN 'Helix Online'
            ELSE nullif(enr_partnership_type, '') END AS partnership,
       nullif(enr_college_code, '') AS college
FROM (SELECT *, (SELECT corrected FROM settings) AS corrected FROM enrollment_table)
