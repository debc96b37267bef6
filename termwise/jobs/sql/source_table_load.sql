WITH row_keys(table_name, pidm, has_term, term_code) AS (
    SELECT 'student_table', stu_pidm, false, NULL FROM student_table
    UNION ALL SELECT 'gpa_table', lgpa_pidm, false, NULL FROM gpa_table
    UNION ALL SELECT 'enrollment_table', enr_pidm, true, enr_term_code FROM enrollment_table
    UNION ALL SELECT 'gpa_term_table', tgpa_pidm, true, tgpa_term_code FROM gpa_term_table
    UNION ALL SELECT 'hp3_table', hp3_pidm, true, hp3_term_code FROM hp3_table
    UNION ALL SELECT 'degree_apps', dap_pidm, true, dap_term_code FROM degree_apps
    UNION ALL SELECT 'graduation_table', deg_pidm, true, deg_term_code FROM graduation_table
    UNION ALL SELECT 'registration_table', reg_pidm, true, reg_term_code FROM registration_table
)
SELECT table_name,
       CASE WHEN pidm IS NULL THEN 'null_pidm'
            WHEN pidm NOT IN (SELECT stu_pidm FROM student_table) THEN 'unknown_student'
            WHEN has_term AND term_code IS NULL THEN 'null_term'
            WHEN has_term AND term_code NOT IN (SELECT term_code FROM termcodes) THEN 'unknown_term'
            ELSE 'loaded' END AS outcome,
       count(*) AS row_count, count(DISTINCT pidm) AS students
FROM row_keys
GROUP BY table_name, outcome
