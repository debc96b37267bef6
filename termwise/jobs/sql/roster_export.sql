SELECT * FROM ${student_roster}
