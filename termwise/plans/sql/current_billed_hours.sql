SELECT "hours" FROM ${enrollments} WHERE term_code = ${current_term_code}
