-- The students to divide into segments, with the four measures.
SELECT *
FROM (SELECT pidm, max("hours") AS billed_hours, max(lgpa_overall_earned) AS credits,
             max(lgpa_overall_gpa) AS gpa,
             (SELECT count(DISTINCT enr_term_code) FROM enrollment_table
              WHERE enr_pidm = pidm AND enr_term_code <= ${current_term_code})::INT AS term_count
      FROM ${current_undergraduates} JOIN gpa_table ON lgpa_pidm = pidm AND lgpa_level_code = 'UG'
      GROUP BY pidm)
WHERE billed_hours IS NOT NULL AND credits IS NOT NULL AND gpa IS NOT NULL
