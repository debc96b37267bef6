SELECT dap_pidm AS pidm, nullif(dap_term_desc, '') AS term_desc
FROM degree_apps
WHERE dap_term_code >= ${current_term_code}
