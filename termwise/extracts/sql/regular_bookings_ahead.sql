SELECT term_desc, term_code, term_fa_proc_yr, regular_counter AS counter, students
FROM ${term_headcounts}
WHERE regular_counter IS NOT NULL
