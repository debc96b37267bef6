SELECT DISTINCT * FROM ${latest_enrollment}
