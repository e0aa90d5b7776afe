-- Listing ids that are null or on two or more rows of the listings export (NA token applied),
-- with their rows and distinct versions (whole rows compared exactly).
WITH raw AS (
    SELECT
        CASE WHEN listing_id = 'NA' THEN NULL ELSE listing_id END AS listing_id,
        CASE WHEN url = 'NA' THEN NULL ELSE url END AS url,
        CASE WHEN title = 'NA' THEN NULL ELSE title END AS title,
        CASE WHEN platform = 'NA' THEN NULL ELSE platform END AS platform,
        CASE WHEN zipcode = 'NA' THEN NULL ELSE zipcode END AS zipcode,
        CASE WHEN lat = 'NA' THEN NULL ELSE lat END AS lat,
        CASE WHEN lng = 'NA' THEN NULL ELSE lng END AS lng,
        CASE WHEN bedrooms = 'NA' THEN NULL ELSE bedrooms END AS bedrooms,
        CASE WHEN bathrooms = 'NA' THEN NULL ELSE bathrooms END AS bathrooms,
        CASE WHEN beds = 'NA' THEN NULL ELSE beds END AS beds,
        CASE WHEN capacity = 'NA' THEN NULL ELSE capacity END AS capacity,
        CASE WHEN adr = 'NA' THEN NULL ELSE adr END AS adr,
        CASE WHEN avg_occ = 'NA' THEN NULL ELSE avg_occ END AS avg_occ,
        CASE WHEN pm_domain_name = 'NA' THEN NULL ELSE pm_domain_name END AS pm_domain_name,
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
),
counts AS (SELECT listing_id, count(*) AS rows FROM raw GROUP BY listing_id),
versions AS (SELECT listing_id, count(*) AS versions FROM (SELECT DISTINCT * FROM raw) GROUP BY listing_id)
SELECT c.listing_id, c.rows, v.versions
FROM counts c JOIN versions v ON c.listing_id IS NOT DISTINCT FROM v.listing_id
WHERE c.listing_id IS NULL OR c.rows >= 2
