SELECT DISTINCT stu_pidm AS pidm,
       EXISTS (FROM degree_apps WHERE dap_pidm = stu_pidm) AS has_applied,
       NOT EXISTS (FROM graduation_table WHERE deg_pidm = stu_pidm) AS lacks_degree
FROM student_table
