SELECT pidm, max(estimated_credits) AS estimated_credits,
       (SELECT max(dap_term_code) FROM degree_apps WHERE dap_pidm = pidm) AS lapsed_term
FROM ${on_track_completers} ANTI JOIN ${pending_applications} USING (pidm)
WHERE NOT EXISTS (FROM graduation_table WHERE deg_pidm = pidm)
GROUP BY pidm
