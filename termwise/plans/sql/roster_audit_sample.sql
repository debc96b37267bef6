SELECT career_advisor, pidm,
       row_number() OVER (PARTITION BY career_advisor
                          ORDER BY sha256('2021:' || pidm), pidm) AS draw_no,
       count(*) OVER (PARTITION BY career_advisor) AS caseload
FROM (SELECT DISTINCT career_advisor, pidm
      FROM ${advisor_routing} SEMI JOIN ${active_cohort} USING (pidm))
QUALIFY draw_no <= ceil(caseload / 20)
