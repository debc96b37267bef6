SELECT max(reg_activity_ts) AS last_activity, max(reg_term_code) AS highest_term
FROM registration_table
