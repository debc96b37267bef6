SELECT DISTINCT pidm, level_code, program FROM ${enrollments}
