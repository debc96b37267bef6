SELECT pidm AS student, term_code AS term, "hours" AS billed_hours,
       "hours"::DOUBLE / 15 AS full_time_equivalent
FROM ${enrollments}
