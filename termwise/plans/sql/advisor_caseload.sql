WITH roster AS MATERIALIZED ${student_roster}
SELECT career_advisor, coach,
       count(DISTINCT pidm) AS students,
       count(DISTINCT pidm) FILTER (school_year IN ('Senior', 'Continuing Senior')) AS seniors,
       count(DISTINCT pidm) FILTER (graduation LIKE '% Degree Applicant') AS applicants,
       count(DISTINCT pidm) FILTER (car_218 = 'Yes') AS in_career_course,
       count(DISTINCT pidm) / min(caseload) AS caseload_share
FROM (SELECT *, count(DISTINCT pidm) OVER (PARTITION BY career_advisor) AS caseload FROM roster)
GROUP BY career_advisor, coach
