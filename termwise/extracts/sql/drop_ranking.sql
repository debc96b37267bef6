SELECT *, row_number() OVER (ORDER BY drops DESC, pidm, term_code) AS place FROM ${drop_counts}
