SELECT pidm, applied_term AS term_code, status = 'on_time' AS is_met
FROM ${stream_open_applications}
