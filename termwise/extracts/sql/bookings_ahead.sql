SELECT term_desc, term_code, term_fa_proc_yr, all_counter AS counter, students
FROM ${term_headcounts}
WHERE all_counter IS NOT NULL
