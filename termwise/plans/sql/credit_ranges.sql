-- The credit bands. Credits have three decimals, so a top of 44.999 leaves no gap below 45.
SELECT band, band_year, low, high + if((SELECT corrected FROM settings), 0.099, 0) AS high
FROM (VALUES
    ('< 45', 'Freshman', 0, 44.9),
    ('45 - 89.9', 'Sophomore', 45, 89.9),
    ('90 - 134.9', 'Junior', 90, 134.9),
    ('>= 135', 'Senior', 135, 1000000)
) AS ranges(band, band_year, low, high)
