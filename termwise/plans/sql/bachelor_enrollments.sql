SELECT * FROM ${enrollments} WHERE pidm IS NOT NULL AND level_code = 'UG' AND degree IN ('BA', 'BS')
