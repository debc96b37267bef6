SELECT pidm, term_code, status
FROM ${career_registrations}
WHERE regexp_matches(term_code::VARCHAR, '^.{4}[139]0')
