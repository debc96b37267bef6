SELECT pidm, last_term,
       (SELECT count(*) FROM ${regular_term_codes}
        WHERE term_code > last_term AND term_code <= ${current_term_code})::INT AS terms_away,
       credits, if(credits > 180, 0, 180 - credits)::DECIMAL(10, 3) AS credits_short
FROM (SELECT pidm, max(term_code) AS last_term
      FROM ${enrollments} SEMI JOIN termcodes USING (term_code)
      WHERE pidm IN (SELECT stu_pidm FROM student_table)
      GROUP BY pidm)
LEFT JOIN ${highest_credits} USING (pidm)
WHERE last_term < ${current_term_code}
  AND NOT EXISTS (FROM graduation_table WHERE deg_pidm = pidm AND deg_term_code >= last_term)
