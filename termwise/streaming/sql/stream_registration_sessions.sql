WITH activity AS (
    SELECT pidm, activity_ts, status,
           activity_ts > lag(activity_ts) OVER (PARTITION BY pidm ORDER BY activity_ts)
               + INTERVAL 30 MINUTE AS after_pause
    FROM ${registrations}
    WHERE pidm IS NOT NULL AND activity_ts IS NOT NULL
)
SELECT pidm, min(activity_ts) AS first_activity, max(activity_ts) AS last_activity,
       count(*) AS row_count, count(*) FILTER (status = 'RE') AS registered,
       count(*) FILTER (status IN ('DD', 'WD')) AS dropped
FROM (SELECT *, count(*) FILTER (after_pause)
                    OVER (PARTITION BY pidm ORDER BY activity_ts) AS sitting
      FROM activity)
GROUP BY pidm, sitting
