SELECT *
FROM ${highest_credits}
WHERE pidm IS NOT NULL AND (credits >= 135 OR pidm IN (SELECT pidm FROM ${pending_applications}))
