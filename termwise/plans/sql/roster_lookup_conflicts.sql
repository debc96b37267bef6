WITH cohort AS (FROM ${active_cohort} LEFT JOIN ${partnership_rules} USING (partnership))
SELECT pidm, lookup, candidates
FROM ${graduation_lookups}
WHERE candidates > 1 AND pidm IN (SELECT pidm FROM cohort)
UNION ALL
SELECT pidm, 'milestone', count(*)
FROM ${program_milestone}
WHERE pidm IN (SELECT pidm FROM cohort WHERE is_transfer)
GROUP BY pidm
HAVING count(*) > 1
