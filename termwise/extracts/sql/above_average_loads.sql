SELECT pidm, "hours"
FROM ${enrollments}
WHERE term_code = ${current_term_code}
QUALIFY "hours" * count("hours") OVER () > sum("hours") OVER ()
