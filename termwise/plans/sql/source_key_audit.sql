WITH keyed AS (
    SELECT 'student_table' AS table_name, stu_pidm AS pidm, NULL::VARCHAR AS level_code,
           NULL::BIGINT AS term_code,
           to_json([nullif(cell, '') FOR cell IN
                    [stu_id, stu_first, stu_last, stu_email, stu_city, stu_zip, stu_state]])
               AS whole
    FROM student_table
    UNION ALL
    SELECT 'enrollment_table', pidm, NULL, term_code, to_json(e)
    FROM ${enrollments} AS e WHERE term_code IS NOT NULL
    UNION ALL
    SELECT 'gpa_table', lgpa_pidm, lgpa_level_code, NULL, to_json(g)
    FROM gpa_table AS g WHERE lgpa_level_code <> ''
    UNION ALL
    SELECT 'gpa_term_table', tgpa_pidm, tgpa_level_code, tgpa_term_code, to_json(t)
    FROM gpa_term_table AS t WHERE tgpa_level_code <> '' AND tgpa_term_code IS NOT NULL
    UNION ALL
    SELECT 'hp3_table', hp3_pidm, NULL, hp3_term_code, to_json(h)
    FROM hp3_table AS h WHERE hp3_term_code IS NOT NULL
)
SELECT table_name, pidm, level_code, term_code, count(*) AS row_count,
       count(DISTINCT whole) AS versions
FROM keyed
WHERE pidm IS NOT NULL
GROUP BY table_name, pidm, level_code, term_code
HAVING count(*) > 1
