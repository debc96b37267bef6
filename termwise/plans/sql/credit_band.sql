SELECT pidm, deg_level, credits, band AS credit_band
FROM (SELECT DISTINCT pidm, deg_level,
             if(deg_level = 'UG', coalesce(credits, 0), NULL)::DECIMAL(9, 3) AS credits
      FROM ${latest_enrollment} LEFT JOIN ${level_standing} USING (pidm))
LEFT JOIN ${credit_ranges} ON credits BETWEEN low AND high
