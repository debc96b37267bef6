SELECT DISTINCT dap_pidm AS pidm, dap_term_code AS term_code,
       dense_rank() OVER (ORDER BY dap_term_code, dap_pidm) AS queue_no
FROM degree_apps
WHERE dap_pidm IS NOT NULL AND dap_term_code >= ${current_term_code}
