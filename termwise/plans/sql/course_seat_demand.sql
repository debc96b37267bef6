WITH states AS (
    SELECT term_code, subject, course_number, pidm, activity_ts, min(status) AS state
    FROM ${registrations}
    WHERE status IN ('RE', 'DD', 'WD', 'WL') AND pidm IS NOT NULL AND term_code IS NOT NULL
      AND subject IS NOT NULL AND course_number IS NOT NULL AND activity_ts IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, (state = 'RE')::INT - lag((state = 'RE')::INT, 1, 0) OVER history AS step,
           bool_or(state = 'WL') OVER history AS has_waited
    FROM states
    WINDOW history AS (PARTITION BY term_code, subject, course_number, pidm ORDER BY activity_ts)
), held AS (
    SELECT *, sum(step) OVER (PARTITION BY term_code, subject, course_number
                              ORDER BY activity_ts) AS seats
    FROM steps
)
SELECT term_code, subject, course_number, max(seats)::BIGINT AS peak_seats,
       first(activity_ts ORDER BY seats DESC, activity_ts) FILTER (seats > 0) AS peak_time,
       sum(step)::BIGINT AS final_seats,
       count(DISTINCT pidm) FILTER (has_waited) AS waitlisted,
       count(DISTINCT pidm) FILTER (has_waited AND state = 'RE') AS admitted
FROM held
GROUP BY term_code, subject, course_number
