SELECT pidm, max_term, (credits + "hours")::DECIMAL(10, 3) AS estimated_credits,
       term_desc AS estimated_term
FROM ${last_prior_snapshots} JOIN ${enrollments} USING (pidm)
WHERE term_code = ${current_term_code} AND credits + "hours" >= 180
