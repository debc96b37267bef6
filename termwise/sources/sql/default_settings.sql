SELECT 2021 AS report_year, DATE '2021-02-15' AS as_of, 202060 AS cohort_floor, false AS corrected
