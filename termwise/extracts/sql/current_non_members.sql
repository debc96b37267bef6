SELECT pidm FROM ${non_member_enrollments} WHERE term_code = ${current_term_code}
