SELECT *, "matched" - won AS shadowed
FROM (SELECT rule_no, advisor,
             (SELECT count(DISTINCT pidm) FROM ${rule_matches}
              WHERE rule_no = r.rule_no) AS "matched",
             (SELECT count(DISTINCT pidm) FROM ${advisor_routing}
              WHERE rule_no = r.rule_no) AS won
      FROM advisor_rules AS r)
