SELECT term_code,
       nullif(term_desc, '') AS term_desc,
       nullif(term_fa_proc_yr, '') AS term_fa_proc_yr,
       (CASE term_acyr_code - (SELECT report_year FROM settings)
            WHEN 0 THEN regexp_matches(term_desc, '^(Fall|Winter)')
                 OR starts_with(term_desc, (SELECT if(corrected, 'Spring', 'Ppring') FROM settings))
            WHEN -1 THEN starts_with(term_desc, 'Summer') END) IS TRUE AS is_reporting,
       (term_code = ${current_term_code}) IS TRUE AS is_current,
       if(ahead, count_if(ahead) OVER by_code, NULL)::INT AS all_counter,
       if(ahead AND regular, count_if(ahead AND regular) OVER by_code, NULL)::INT AS regular_counter
FROM (SELECT *, term_code >= ${current_term_code} AS ahead,
             term_code IN ${regular_term_codes} AS regular
      FROM termcodes)
WINDOW by_code AS (ORDER BY term_code)
