SELECT dap_pidm AS pidm, dap_term_code AS applied_term, min(deg_term_code) AS awarded_term,
       CASE WHEN awarded_term IS NULL THEN 'open'
            WHEN awarded_term = dap_term_code THEN 'on_time'
            ELSE 'delayed' END AS status
FROM degree_apps
LEFT JOIN graduation_table
       ON deg_pidm = dap_pidm AND deg_term_code BETWEEN dap_term_code AND dap_term_code + 100
WHERE dap_pidm IS NOT NULL AND dap_term_code IS NOT NULL
GROUP BY dap_pidm, dap_term_code
