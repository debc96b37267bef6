SELECT pidm, term_code, (12 - floor(coalesce(credits, 0) / 15))::INT AS terms_needed
FROM ${snapshots}
WHERE level_code = 'UG'
