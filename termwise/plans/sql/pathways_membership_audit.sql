SELECT pidm, term_code,
       CASE WHEN listed IS NULL THEN if(tagged, 'not_listed', NULL)
            WHEN tagged IS NULL THEN 'not_enrolled'
            WHEN NOT tagged THEN 'not_tagged'
            WHEN regexp_full_match(year_code, 'Y[1-6]|Y7\+') IS NOT TRUE THEN 'no_year'
       END AS finding
FROM (SELECT pidm, term_code, bool_or(partnership = 'Pathways') IS TRUE AS tagged
      FROM ${enrollments} GROUP BY pidm, term_code)
FULL JOIN (SELECT DISTINCT hp3_pidm AS pidm, hp3_term_code AS term_code, true AS listed
           FROM hp3_table) USING (pidm, term_code)
LEFT JOIN pathways_years USING (pidm, term_code)
WHERE pidm IS NOT NULL AND term_code IS NOT NULL AND finding IS NOT NULL
