-- For each student, the first of the three lookups that has any answer.
SELECT pidm, lookup, count(*) AS candidates, min(concat(term_desc, ending)) AS answer
FROM (SELECT pidm, 1 AS step, 'award' AS lookup, term_desc, ' Graduate' AS ending
      FROM ${year_graduates}
      UNION ALL
      SELECT pidm, 2, 'application', term_desc, ' Degree Applicant' FROM ${pending_applications}
      UNION ALL
      SELECT pidm, 3, 'on_track', estimated_term, ' Estimated' FROM ${on_track_completers})
GROUP BY pidm, step, lookup
QUALIFY step = min(step) OVER (PARTITION BY pidm)
