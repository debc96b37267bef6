SELECT DISTINCT stu_pidm AS pidm,
       if(EXISTS (FROM ${career_registrations} AS r
                  WHERE r.pidm = stu_pidm AND status = 'RE' AND term_code = ${current_term_code}),
          'Yes', 'No') AS car_218
FROM student_table
