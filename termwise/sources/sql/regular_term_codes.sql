SELECT term_code FROM termcodes WHERE substr(term_code::VARCHAR, 5, 2) IN ('10', '30', '90')
