-- Each partnership with the group it is shown as, and whether it counts as a transfer one.
SELECT * FROM (VALUES
    ('Non-Partnership', if((SELECT corrected FROM settings), 'Transfer', NULL), true),
    ('Non-partnership', 'Transfer', false),
    ('NCE Partnerships', 'Transfer', true),
    ('Day Time', 'Transfer', true),
    ('Helix Online', 'University Online', true),
    ('University Online', 'University Online', true)
) AS rules(partnership, shown_as, is_transfer)
