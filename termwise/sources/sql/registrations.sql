SELECT reg_pidm AS pidm, reg_term_code AS term_code, nullif(reg_crse_subj_code, '') AS subject,
       nullif(reg_crse_numb, '') AS course_number, nullif(reg_crse_status_code, '') AS status,
       reg_credit_hrs AS "hours", reg_activity_ts AS activity_ts
FROM registration_table
