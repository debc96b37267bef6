SELECT pidm, term_code,
       CASE WHEN "hours" >= 12 THEN 'Full-time'
            WHEN "hours" >= 9 THEN 'Three-quarter time'
            WHEN "hours" >= 6 THEN 'Half-time'
            WHEN "hours" >= 0 THEN 'Less than half' END AS load_status
FROM ${enrollments}
