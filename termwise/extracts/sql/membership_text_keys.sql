SELECT hp3_pidm::VARCHAR AS pidm, hp3_term_code::VARCHAR AS term_code FROM hp3_table
