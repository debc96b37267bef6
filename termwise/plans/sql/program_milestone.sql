SELECT DISTINCT pidm,
       if(category = 'New', 'First term',
          if(coalesce(credits, 0) + "hours" >= 180, 'Graduating term', 'Mid-Program')) AS milestone
FROM ${bachelor_enrollments} AS e LEFT JOIN ${level_standing} USING (pidm)
WHERE term_code = ${current_term_code} AND status = 'DS'
  AND pidm IN (SELECT stu_pidm FROM student_table)
  AND pidm NOT IN (SELECT hp3_pidm FROM hp3_table WHERE hp3_term_code = ${current_term_code})
