SELECT term_code, count(*) AS applicants,
       count(*) FILTER (awarded = term_code) AS awarded_same_term,
       count(*) FILTER (awarded > term_code) AS awarded_later,
       count(*) FILTER (awarded IS NULL) AS not_awarded,
       count(awarded) / count(*) AS "conversion"
FROM (SELECT dap_term_code AS term_code, min(deg_term_code) AS awarded
      FROM degree_apps
      LEFT JOIN graduation_table ON deg_pidm = dap_pidm AND deg_term_code >= dap_term_code
      WHERE dap_pidm IS NOT NULL AND dap_term_code IS NOT NULL
      GROUP BY dap_pidm, dap_term_code)
GROUP BY term_code
