SELECT max(term_code) FROM termcodes WHERE term_start_date < (SELECT as_of FROM settings)
