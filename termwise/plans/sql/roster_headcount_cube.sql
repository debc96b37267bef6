SELECT grouping(college, partnership, school_year)::INT AS rolled_up,
       college, partnership, school_year,
       count(*) AS roster_rows, count(DISTINCT pidm) AS students, avg(gpa)::DOUBLE AS mean_gpa
FROM ${student_roster}
GROUP BY CUBE (college, partnership, school_year)
HAVING count(*) > 0
