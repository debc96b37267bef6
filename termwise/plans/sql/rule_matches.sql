-- Every distinct latest enrollment with every advisor rule that matches it.
WITH rules AS (
    SELECT * REPLACE (
        [coalesce(spelling[p], p) FOR p IN partnership_in] AS partnership_in,
        [coalesce(spelling[p], p) FOR p IN partnership_not_in] AS partnership_not_in)
    FROM (SELECT *, if((SELECT corrected FROM settings),
                       MAP {'Non-partnership': 'Non-Partnership', 'Helix online': 'Helix Online'},
                       NULL) AS spelling
          FROM advisor_rules)
)
SELECT e.*, rule_no, advisor
FROM (SELECT DISTINCT pidm, deg_level, partnership, campus, program FROM ${latest_enrollment}) AS e
LEFT JOIN rules
       ON (level_in IS NULL OR list_contains(level_in, deg_level))
      AND (level_not_in IS NULL OR NOT list_contains(level_not_in, deg_level))
      AND (partnership_in IS NULL OR list_contains(partnership_in, partnership))
      AND (partnership_not_in IS NULL OR NOT list_contains(partnership_not_in, partnership))
      AND (campus_in IS NULL OR list_contains(campus_in, campus))
      AND (campus_not_in IS NULL OR NOT list_contains(campus_not_in, campus))
      AND (program_in IS NULL OR list_contains(program_in, program))
