WITH upserted AS MATERIALIZED ${enrollment_upsert}
FROM (WITH enrollment_table AS (FROM upserted) FROM ${student_roster})
