-- The calendar columns of the listings export, in header order, with the null token applied.
SELECT
    CASE WHEN nights_2026_01 = 'NA' THEN NULL ELSE nights_2026_01 END AS nights_2026_01,
    CASE WHEN nights_2026_02 = 'NA' THEN NULL ELSE nights_2026_02 END AS nights_2026_02,
    CASE WHEN nights_2026_03 = 'NA' THEN NULL ELSE nights_2026_03 END AS nights_2026_03,
    CASE WHEN nights_2026_04 = 'NA' THEN NULL ELSE nights_2026_04 END AS nights_2026_04,
    CASE WHEN nights_2026_05 = 'NA' THEN NULL ELSE nights_2026_05 END AS nights_2026_05,
    CASE WHEN nights_2026_06 = 'NA' THEN NULL ELSE nights_2026_06 END AS nights_2026_06,
    CASE WHEN nights_2026_07 = 'NA' THEN NULL ELSE nights_2026_07 END AS nights_2026_07,
    CASE WHEN nights_2026_08 = 'NA' THEN NULL ELSE nights_2026_08 END AS nights_2026_08,
    CASE WHEN nights_2026_09 = 'NA' THEN NULL ELSE nights_2026_09 END AS nights_2026_09,
    CASE WHEN nights_2026_10 = 'NA' THEN NULL ELSE nights_2026_10 END AS nights_2026_10,
    CASE WHEN nights_2026_11 = 'NA' THEN NULL ELSE nights_2026_11 END AS nights_2026_11,
    CASE WHEN nights_2026_12 = 'NA' THEN NULL ELSE nights_2026_12 END AS nights_2026_12
FROM listings
