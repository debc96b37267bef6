SELECT pidm, threshold, term_code, credits
FROM ${snapshots} JOIN (VALUES (45), (90), (135), (180)) AS t(threshold) ON credits >= threshold
WHERE level_code = 'UG' AND pidm IS NOT NULL AND term_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pidm, threshold ORDER BY term_code, credits DESC) = 1
