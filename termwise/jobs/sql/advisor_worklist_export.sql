SELECT DISTINCT career_advisor, pidm, "name", email, prog_desc, credits, gpa, graduation, car_218,
       stu_city, zipcode
FROM ${student_roster}
