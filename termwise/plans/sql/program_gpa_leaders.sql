SELECT program, pidm, gpa, credits,
       rank() OVER (PARTITION BY program ORDER BY gpa DESC, credits DESC)::INT AS place
FROM (SELECT DISTINCT program, pidm FROM ${current_undergraduates} WHERE program IS NOT NULL)
JOIN (SELECT pidm, gpa, coalesce(credits, 0)::DECIMAL(9, 3) AS credits
      FROM ${level_standing} WHERE gpa IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY pidm ORDER BY coalesce(credits, 0) DESC, gpa DESC) = 1
     ) USING (pidm)
QUALIFY place <= 10
