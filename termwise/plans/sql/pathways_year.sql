SELECT t.pidm, termcode, is_member, if(is_member, nullif(year_code, ''), NULL) AS year_code
FROM (SELECT pidm, termcode,
             EXISTS (FROM hp3_table WHERE hp3_pidm = pidm AND hp3_term_code = termcode) AS is_member
      FROM ${term_label}) AS t
LEFT JOIN pathways_years AS y ON y.pidm = t.pidm AND y.term_code = termcode
