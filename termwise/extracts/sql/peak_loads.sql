SELECT pidm, max("hours") AS peak_hours
FROM ${enrollments}
WHERE pidm IS NOT NULL AND term_code IS NOT NULL
GROUP BY pidm
