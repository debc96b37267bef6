SELECT term_code AS termcode, students FROM ${term_headcounts} WHERE is_reporting
