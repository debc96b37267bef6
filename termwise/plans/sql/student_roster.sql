-- Each label is looked up in the statement that defines it, by the values that it depends on.
SELECT DISTINCT
       e.pidm, c.id, c."first", c."last", c."name", c.email,
       e.deg_level, e.college, e.program, e.prog_desc, e.major,
       coalesce(p.shown_as, e.partnership) AS partnership, e.coach,
       e.shown_credits AS credits, b.band AS credit_band, e.gpa, t.recent_enrolled, g.graduation,
       e.campus, y.school_year, m.transfer_ms, a.career_advisor, f.car_218,
       c.stu_city, c.zipcode, c.stu_state
FROM (SELECT *, if(deg_level = 'UG', coalesce(credits, 0), NULL)::DECIMAL(9, 3) AS shown_credits
      FROM ${active_cohort} LEFT JOIN ${level_standing} USING (pidm)) AS e
JOIN ${student_contact} AS c ON c.pidm = e.pidm
JOIN ${term_label} AS t ON t.pidm = e.pidm
JOIN ${course_flag} AS f ON f.pidm = e.pidm
JOIN ${graduation_status} AS g ON g.pidm = e.pidm
     AND (g.partnership, g.credits) IS NOT DISTINCT FROM (e.partnership, e.credits)
JOIN ${class_year} AS y ON y.pidm = e.pidm
     AND (y.deg_level, y.partnership, y.credits)
         IS NOT DISTINCT FROM (e.deg_level, e.partnership, e.credits)
JOIN ${transfer_milestone} AS m ON m.pidm = e.pidm
     AND m.partnership IS NOT DISTINCT FROM e.partnership
JOIN ${advisor_routing} AS a ON a.pidm = e.pidm
     AND (a.deg_level, a.partnership, a.campus, a.program)
         IS NOT DISTINCT FROM (e.deg_level, e.partnership, e.campus, e.program)
LEFT JOIN ${partnership_rules} AS p ON p.partnership = e.partnership
LEFT JOIN ${credit_ranges} AS b ON e.shown_credits BETWEEN b.low AND b.high
