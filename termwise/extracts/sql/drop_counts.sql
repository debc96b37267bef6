SELECT pidm, term_code, count(*) AS drops
FROM ${registrations}
WHERE pidm IS NOT NULL AND term_code IS NOT NULL AND status IN ('DD', 'WD')
GROUP BY pidm, term_code
