SELECT *
FROM ${enrollments} AS e(
    enr_pidm, enr_term_code, enr_term_desc, enr_category_code, enr_hours_bill, enr_nds_code,
    enr_level_code, enr_degree_code, enr_program_code, enr_program_desc, enr_major_desc,
    enr_campus_code, enr_advisor, enr_partnership_type, enr_college_code)
