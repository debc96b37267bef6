SELECT pidm, max_term AS snapshot_term, max(credits) AS credits
FROM ${last_prior_snapshots}
WHERE pidm IN (SELECT pidm FROM ${enrollments} WHERE term_code = ${current_term_code})
GROUP BY pidm, max_term
