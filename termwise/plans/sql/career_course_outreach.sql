SELECT pidm, credits, count(DISTINCT term_code) AS attempts, max(term_code) AS last_attempt_term
FROM ${highest_credits} LEFT JOIN ${career_registrations} USING (pidm)
WHERE credits >= 90 AND pidm IN (SELECT pidm FROM ${current_undergraduates})
GROUP BY pidm, credits
HAVING count(*) FILTER (status = 'RE') = 0
