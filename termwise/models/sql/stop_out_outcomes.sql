-- Who stopped out after Fall 2020, beside the term GPA that the model has to improve on.
WITH following AS (SELECT min(term_code) FROM ${regular_term_codes} WHERE term_code > 202090)
SELECT DISTINCT pidm,
       NOT EXISTS (FROM enrollment_table WHERE enr_pidm = pidm AND enr_term_code = (FROM following))
       AND NOT EXISTS (FROM graduation_table WHERE deg_pidm = pidm
                       AND deg_term_code >= 202090 AND deg_term_code < (FROM following))
           AS stopped_out,
       (SELECT coalesce(max(tgpa_term_gpa), 3)::DOUBLE FROM gpa_term_table
        WHERE tgpa_pidm = pidm AND tgpa_term_code = 202090) AS term_gpa
FROM ${enrollments}
WHERE pidm IS NOT NULL AND term_code = 202090
