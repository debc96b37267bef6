WITH states AS (
    SELECT pidm, term_code, program, campus
    FROM ${enrollments}
    WHERE pidm IS NOT NULL AND term_code IS NOT NULL AND program IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pidm, term_code ORDER BY program, campus NULLS LAST) = 1
), starts AS (
    FROM states
    WINDOW previous AS (PARTITION BY pidm ORDER BY term_code)
    QUALIFY program IS DISTINCT FROM lag(program) OVER previous
         OR campus IS DISTINCT FROM lag(campus) OVER previous
)
SELECT pidm, (row_number() OVER in_order)::INT AS version_no, program, campus,
       term_code AS valid_from, lead(term_code) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY pidm ORDER BY term_code)
