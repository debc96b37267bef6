SELECT coalesce(stu_pidm, t.pidm) AS pidm, termcode AS last_term,
       CASE WHEN stu_pidm IS NULL THEN 'unknown_student'
            WHEN termcode IS NULL THEN 'never_enrolled'
            ELSE 'not_recently_enrolled' END AS reason
FROM (SELECT DISTINCT stu_pidm FROM student_table) FULL JOIN ${term_label} AS t ON t.pidm = stu_pidm
WHERE coalesce(stu_pidm, t.pidm) NOT IN (SELECT c.pidm FROM ${active_cohort} AS c)
