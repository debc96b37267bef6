SELECT pidm, max(credits) AS credits FROM ${level_standing} GROUP BY pidm
