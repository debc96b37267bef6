-- The projection for every amount of credits that occurs, and for none.
WITH calendar AS ${term_calendar}
SELECT credits, terms_needed, r.term_desc AS regular_term, a.term_desc AS any_term
FROM (SELECT credits, (12 - floor(coalesce(credits, 0) / 15))::INT AS terms_needed
      FROM (SELECT credits FROM ${level_standing} UNION SELECT NULL))
LEFT JOIN calendar AS r ON r.regular_counter = terms_needed
LEFT JOIN calendar AS a ON a.all_counter = terms_needed
