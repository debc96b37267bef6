SELECT DISTINCT pidm, deg_level, partnership, credits,
       coalesce(
           if(deg_level = 'GE' OR deg_level = 'GR' AND (SELECT corrected FROM settings),
              'Masters', NULL),
           if(partnership = 'Pathways', pathways_class, NULL),
           if(partnership <> 'Pathways' AND coalesce(credits, 0) < 45, 'Freshman', NULL),
           if(partnership <> 'Pathways' OR band_year = 'Senior', band_year, NULL)
       ) AS school_year
FROM ${latest_enrollment}
JOIN ${pathways_year} USING (pidm)
LEFT JOIN ${level_standing} USING (pidm)
LEFT JOIN ${credit_ranges} ON credits BETWEEN low AND high
LEFT JOIN (VALUES ('Y1', 'Freshman'), ('Y2', 'Sophomore'), ('Y3', 'Junior'), ('Y4', 'Senior'),
                  ('Y5', 'Continuing Senior'), ('Y6', 'Continuing Senior'),
                  ('Y7+', 'Continuing Senior')
          ) AS classes(year_code, pathways_class) USING (year_code)
