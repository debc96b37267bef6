WITH seeking AS (
    SELECT pidm, term_code, ${current_term_code} - term_code AS distance
    FROM ${bachelor_enrollments} WHERE status = 'DS'
)
SELECT DISTINCT pidm, first_term, last_term, (first_term = last_term) IS TRUE AS is_second_term
FROM seeking
LEFT JOIN (SELECT pidm, min(term_code) AS first_term FROM seeking
           WHERE distance BETWEEN 1 AND 100 GROUP BY pidm) USING (pidm)
LEFT JOIN (SELECT pidm, termcode AS last_term FROM ${last_prior_term}) USING (pidm)
WHERE distance = 0
