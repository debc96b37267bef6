SELECT DISTINCT pidm, e.partnership AS raw_partnership,
       coalesce(shown_as, e.partnership) AS partnership
FROM ${latest_enrollment} AS e LEFT JOIN ${partnership_rules} USING (partnership)
