SELECT activity_ts::DATE AS activity_date, subject, count(*) AS row_count,
       count(*) FILTER (status = 'RE') AS registered,
       count(*) FILTER (status IN ('DD', 'WD')) AS dropped,
       count(*) FILTER (status = 'WL') AS waitlisted
FROM ${registrations}
WHERE activity_ts IS NOT NULL
GROUP BY activity_date, subject
