WITH labels AS (
    SELECT term_code, unnest([1, 2, 3]) AS kind,
           nullif(term_desc, '') || unnest([' Graduate', ' Degree Applicant', ' Estimated'])
               AS graduation
    FROM termcodes
), students AS (
    SELECT college, term_code, kind
    FROM ${student_roster} JOIN labels USING (graduation)
    WHERE deg_level = 'UG'
    QUALIFY row_number() OVER (PARTITION BY college, pidm ORDER BY term_code, kind) = 1
)
SELECT college, term_code, count(*) FILTER (kind = 1) AS graduates,
       count(*) FILTER (kind = 2) AS applicants, count(*) FILTER (kind = 3) AS estimated,
       sum(count(*)) OVER (PARTITION BY college ORDER BY term_code)::BIGINT AS cumulative
FROM students
GROUP BY college, term_code
