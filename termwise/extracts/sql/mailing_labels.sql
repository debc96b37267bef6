SELECT stu_pidm AS pidm, concat(stu_first, ' ', stu_last) AS name_line,
       concat(stu_city, ', ', stu_state, ' ', stu_zip) AS place_line
FROM student_table
