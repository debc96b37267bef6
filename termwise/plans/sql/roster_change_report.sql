WITH old_rows AS MATERIALIZED ${student_roster},
new_rows AS MATERIALIZED ${roster_incremental_refresh},
sided AS (
    SELECT pidm, 'old' AS side, to_json(old_rows) AS cells FROM old_rows
    UNION ALL
    SELECT pidm, 'new', to_json(new_rows) FROM new_rows
), counts AS (
    SELECT pidm,
           CASE WHEN pidm NOT IN (SELECT pidm FROM old_rows) THEN 'entered'
                WHEN pidm NOT IN (SELECT pidm FROM new_rows) THEN 'left'
                ELSE 'changed' END AS change_kind,
           count(*) FILTER (side = 'old') AS rows_removed,
           count(*) FILTER (side = 'new') AS rows_added
    FROM (FROM sided QUALIFY count(*) OVER (PARTITION BY pidm, cells) = 1)
    GROUP BY pidm
), differing AS (
    SELECT DISTINCT pidm, column_name, list_position(json_keys(cells), column_name) AS column_no
    FROM (SELECT *, unnest(json_keys(cells)) AS column_name
          FROM sided SEMI JOIN counts USING (pidm))
    QUALIFY count(DISTINCT side) OVER (PARTITION BY pidm, column_name, cells ->> column_name) = 1
)
SELECT pidm, change_kind, rows_removed, rows_added,
       if(change_kind = 'changed', coalesce(listed, ''), NULL) AS changed_columns
FROM counts
LEFT JOIN (SELECT pidm, string_agg(column_name, ',' ORDER BY column_no) AS listed
           FROM differing GROUP BY pidm) USING (pidm)
