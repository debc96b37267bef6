WITH overall AS (
    SELECT lgpa_pidm AS pidm, nullif(lgpa_level_code, '') AS level_code,
           max(coalesce(lgpa_overall_earned, 0))::DECIMAL(9, 3) AS overall_credits
    FROM gpa_table
    GROUP BY ALL
), last_snapshot AS (
    SELECT pidm, level_code, term_code AS snapshot_term,
           coalesce(credits, 0)::DECIMAL(9, 3) AS snapshot_credits
    FROM ${snapshots}
    WHERE term_code < ${current_term_code}
    QUALIFY row_number() OVER (PARTITION BY pidm, level_code
                               ORDER BY term_code DESC, snapshot_credits DESC) = 1
)
SELECT *, (overall_credits - snapshot_credits)::DECIMAL(10, 3) AS difference,
       CASE WHEN snapshot_term IS NULL THEN 'no_snapshot'
            WHEN overall_credits IS NULL THEN 'no_overall'
            ELSE 'differs' END AS finding
FROM overall FULL JOIN last_snapshot USING (pidm, level_code)
WHERE pidm IS NOT NULL AND level_code IS NOT NULL
  AND overall_credits IS DISTINCT FROM snapshot_credits
