SELECT DISTINCT stu_pidm AS pidm, credits, gpa
FROM student_table LEFT JOIN ${level_standing} AS s ON s.pidm = stu_pidm
