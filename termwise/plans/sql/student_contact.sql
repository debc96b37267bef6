SELECT DISTINCT
       stu_pidm AS pidm,
       nullif(stu_id, '') AS id,
       nullif(stu_first, '') AS "first",
       nullif(stu_last, '') AS "last",
       concat(stu_first, ' ', stu_last) AS "name",
       nullif(stu_email, '') AS email,
       nullif(stu_city, '') AS stu_city,
       left(nullif(stu_zip, ''), 5) AS zipcode,
       nullif(stu_state, '') AS stu_state
FROM student_table
