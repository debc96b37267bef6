SELECT term_code FROM termcodes WHERE term_code <= ${current_term_code}
