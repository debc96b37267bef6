SELECT term_code, activity_term, count(*) AS registrations, avg(lead_days) AS mean_lead_days
FROM (SELECT term_code, term_start_date - activity_date AS lead_days,
             (SELECT max(t.term_code) FROM termcodes AS t
              WHERE t.term_start_date < activity_date) AS activity_term
      FROM (SELECT term_code, activity_ts::DATE AS activity_date FROM ${registrations})
      JOIN termcodes USING (term_code)
      WHERE activity_date IS NOT NULL)
GROUP BY term_code, activity_term
