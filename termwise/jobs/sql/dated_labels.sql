SELECT DISTINCT (SELECT as_of FROM settings) AS as_of, pidm, graduation, transfer_ms, car_218
FROM ${student_roster}
