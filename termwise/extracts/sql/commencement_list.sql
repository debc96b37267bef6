SELECT pidm, term_desc FROM ${year_graduates}
UNION
SELECT pidm, term_desc FROM ${pending_applications}
