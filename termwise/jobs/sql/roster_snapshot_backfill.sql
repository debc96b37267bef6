FROM (WITH settings AS (SELECT * REPLACE (DATE '2020-02-15' AS as_of, 2020 AS report_year)
                        FROM ${default_settings})
      FROM ${dated_labels})
UNION ALL
FROM (WITH settings AS (SELECT * REPLACE (DATE '2020-10-15' AS as_of) FROM ${default_settings})
      FROM ${dated_labels})
UNION ALL
FROM (WITH settings AS (SELECT * REPLACE (DATE '2021-01-04' AS as_of) FROM ${default_settings})
      FROM ${dated_labels})
UNION ALL
FROM ${dated_labels}
