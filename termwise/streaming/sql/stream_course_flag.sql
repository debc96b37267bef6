SELECT pidm, term_code, if(bool_or(status = 'RE'), 'Yes', 'No') AS car_218,
       first(status ORDER BY activity_ts DESC NULLS LAST, status) AS last_status,
       max(activity_ts) AS last_activity
FROM ${career_registrations}
WHERE pidm IS NOT NULL AND term_code IS NOT NULL AND status IS NOT NULL
GROUP BY pidm, term_code
