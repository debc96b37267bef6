SELECT * FROM ${level_standing} WHERE credits >= 45 AND credits <= 89.9
