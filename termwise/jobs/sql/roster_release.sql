WITH known AS (SELECT stu_pidm FROM student_table),
calendar AS (SELECT term_code FROM termcodes),
loaded_gpa_table AS MATERIALIZED (FROM gpa_table WHERE lgpa_pidm IN (FROM known)),
loaded_enrollment_table AS MATERIALIZED (
    FROM enrollment_table WHERE enr_pidm IN (FROM known) AND enr_term_code IN (FROM calendar)),
loaded_gpa_term_table AS MATERIALIZED (
    FROM gpa_term_table WHERE tgpa_pidm IN (FROM known) AND tgpa_term_code IN (FROM calendar)),
loaded_hp3_table AS MATERIALIZED (
    FROM hp3_table WHERE hp3_pidm IN (FROM known) AND hp3_term_code IN (FROM calendar)),
loaded_degree_apps AS MATERIALIZED (
    FROM degree_apps WHERE dap_pidm IN (FROM known) AND dap_term_code IN (FROM calendar)),
loaded_graduation_table AS MATERIALIZED (
    FROM graduation_table WHERE deg_pidm IN (FROM known) AND deg_term_code IN (FROM calendar)),
loaded_registration_table AS MATERIALIZED (
    FROM registration_table WHERE reg_pidm IN (FROM known) AND reg_term_code IN (FROM calendar)),
upserted AS MATERIALIZED (
    WITH enrollment_table AS (FROM loaded_enrollment_table) FROM ${enrollment_upsert})
FROM (WITH enrollment_table AS (FROM upserted),
           gpa_table AS (FROM loaded_gpa_table),
           gpa_term_table AS (FROM loaded_gpa_term_table),
           hp3_table AS (FROM loaded_hp3_table),
           degree_apps AS (FROM loaded_degree_apps),
           graduation_table AS (FROM loaded_graduation_table),
           registration_table AS (FROM loaded_registration_table)
      FROM ${student_roster})
