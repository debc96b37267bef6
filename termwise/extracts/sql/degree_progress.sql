SELECT pidm, (180 - credits)::DECIMAL(10, 3) AS credits_to_go,
       (credits + 15)::DECIMAL(10, 3) AS credits_next_term, credits::DOUBLE / 180 AS share_earned
FROM ${level_standing}
