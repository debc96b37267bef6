SELECT pidm, termcode,
       MAP {'10': 'Winter', '30': 'Spring', '60': 'Summer', '90': 'Fall'}[digits[5:6]]
           || ' ' || digits[1:4] AS recent_enrolled
FROM (SELECT DISTINCT pidm, termcode, termcode::VARCHAR AS digits FROM ${latest_enrollment})
