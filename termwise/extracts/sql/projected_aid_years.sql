SELECT pidm, credits, term_code, term_fa_proc_yr
FROM ${projected_term} LEFT JOIN ${term_calendar} ON all_counter = terms_needed
