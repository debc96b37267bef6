SELECT DISTINCT *
FROM ${latest_enrollment}
WHERE pidm IN (SELECT stu_pidm FROM student_table)
  AND (termcode >= (SELECT cohort_floor FROM settings)
       OR termcode IN (SELECT term_code FROM ${term_calendar} WHERE is_reporting))
