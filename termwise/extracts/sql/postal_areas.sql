SELECT stu_pidm AS pidm, left(nullif(stu_zip, ''), 5) AS zipcode,
       left(nullif(stu_zip, ''), 3) AS postal_area
FROM student_table
