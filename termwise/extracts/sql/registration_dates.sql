SELECT pidm, term_code, activity_ts::DATE AS activity_date,
       activity_ts < (SELECT as_of FROM settings) AS is_past
FROM ${registrations}
