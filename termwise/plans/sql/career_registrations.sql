SELECT * FROM ${registrations} WHERE subject = 'CAR' AND course_number = '218'
