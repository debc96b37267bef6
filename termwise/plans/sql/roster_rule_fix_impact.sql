WITH sided AS (
    SELECT 'old' AS side, * FROM ${student_roster}
    UNION ALL
    SELECT 'new', * FROM (
        WITH settings AS (SELECT * REPLACE (true AS corrected) FROM ${default_settings})
        FROM ${student_roster})
)
SELECT pidm, column_name, min(side) AS side, "label"
FROM sided UNPIVOT INCLUDE NULLS ("label" FOR column_name IN (
    partnership, credit_band, graduation, school_year, transfer_ms, career_advisor))
GROUP BY pidm, column_name, "label"
HAVING count(DISTINCT side) = 1
