SELECT term_code, campus, count(*) AS students, sum(billed)::DECIMAL(19, 3) AS billed_hours
FROM (SELECT enr_term_code AS term_code, enr_campus_code AS campus,
             max(coalesce(enr_hours_bill, 0)) AS billed
      FROM ${enrollment_upsert}
      WHERE enr_pidm IS NOT NULL AND enr_term_code IN (SELECT term_code FROM termcodes)
      GROUP BY enr_term_code, enr_campus_code, enr_pidm)
GROUP BY term_code, campus
