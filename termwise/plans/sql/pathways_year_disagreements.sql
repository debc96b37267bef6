SELECT pidm, term_code, d.year_code AS derived_year, nullif(s.year_code, '') AS supplied_year
FROM ${pathways_year_derivation} AS d LEFT JOIN pathways_years AS s USING (pidm, term_code)
WHERE derived_year IS DISTINCT FROM supplied_year
