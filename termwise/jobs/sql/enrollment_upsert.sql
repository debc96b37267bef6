WITH deciding AS (
    FROM enrollment_changes
    WHERE enr_pidm IS NOT NULL AND enr_term_code IN (SELECT term_code FROM termcodes)
      AND chg_op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY enr_pidm, enr_term_code ORDER BY chg_id DESC) = 1
), merged_rows AS (
    FROM enrollment_table ANTI JOIN deciding USING (enr_pidm, enr_term_code)
    UNION ALL BY NAME
    SELECT * EXCLUDE (chg_id, chg_op, chg_ts) FROM deciding WHERE chg_op <> 'D'
)
SELECT enr_pidm, enr_term_code,
       nullif(enr_term_desc, '') AS enr_term_desc,
       nullif(enr_category_code, '') AS enr_category_code,
       enr_hours_bill,
       nullif(enr_nds_code, '') AS enr_nds_code,
       nullif(enr_level_code, '') AS enr_level_code,
       nullif(enr_degree_code, '') AS enr_degree_code,
       nullif(enr_program_code, '') AS enr_program_code,
       nullif(enr_program_desc, '') AS enr_program_desc,
       nullif(enr_major_desc, '') AS enr_major_desc,
       nullif(enr_campus_code, '') AS enr_campus_code,
       nullif(enr_advisor, '') AS enr_advisor,
       nullif(enr_partnership_type, '') AS enr_partnership_type,
       nullif(enr_college_code, '') AS enr_college_code
FROM merged_rows
