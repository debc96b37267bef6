SELECT dap_pidm AS pidm, dap_term_code AS term_code, nullif(dap_term_desc, '') AS term_desc
FROM degree_apps
WHERE dap_pidm IS NOT NULL
QUALIFY dap_term_code = max(dap_term_code) OVER (PARTITION BY dap_pidm)
