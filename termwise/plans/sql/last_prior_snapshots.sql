SELECT pidm, term_code AS max_term, coalesce(credits, 0)::DECIMAL(9, 3) AS credits
FROM ${snapshots}
WHERE pidm IS NOT NULL AND level_code = 'UG' AND term_code < ${current_term_code}
QUALIFY term_code = max(term_code) OVER (PARTITION BY pidm)
