SELECT DISTINCT stu_pidm AS pidm,
       (SELECT if(count(*) > 1, 'Ambiguous', min(term_desc))
        FROM ${pending_applications} AS a WHERE a.pidm = stu_pidm) AS applied_term
FROM student_table
