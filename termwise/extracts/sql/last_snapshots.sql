SELECT *
FROM ${snapshots}
WHERE pidm IS NOT NULL
QUALIFY term_code = max(term_code) OVER (PARTITION BY pidm, level_code)
