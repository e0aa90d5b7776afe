-- Listing ids on two or more rows of each scrape table (null token applied),
-- with their rows and distinct versions (whole rows compared exactly).
WITH homeaway_scrape_raw AS (
    SELECT
        CASE WHEN listing_id = 'null' THEN NULL ELSE listing_id END AS listing_id,
        CASE WHEN bathrooms = 'null' THEN NULL ELSE bathrooms END AS bathrooms,
        CASE WHEN bedrooms = 'null' THEN NULL ELSE bedrooms END AS bedrooms,
        CASE WHEN lat = 'null' THEN NULL ELSE lat END AS lat,
        CASE WHEN lng = 'null' THEN NULL ELSE lng END AS lng,
        CASE WHEN capacity = 'null' THEN NULL ELSE capacity END AS capacity
    FROM homeaway_scrape
),
homeaway_scrape_counts AS (SELECT listing_id, count(*) AS rows FROM homeaway_scrape_raw GROUP BY listing_id),
homeaway_scrape_versions AS (SELECT listing_id, count(*) AS versions FROM (SELECT DISTINCT * FROM homeaway_scrape_raw) GROUP BY listing_id),
booking_scrape_raw AS (
    SELECT
        CASE WHEN listing_id = 'null' THEN NULL ELSE listing_id END AS listing_id,
        CASE WHEN lat = 'null' THEN NULL ELSE lat END AS lat,
        CASE WHEN lng = 'null' THEN NULL ELSE lng END AS lng
    FROM booking_scrape
),
booking_scrape_counts AS (SELECT listing_id, count(*) AS rows FROM booking_scrape_raw GROUP BY listing_id),
booking_scrape_versions AS (SELECT listing_id, count(*) AS versions FROM (SELECT DISTINCT * FROM booking_scrape_raw) GROUP BY listing_id)
SELECT 'homeaway_scrape' AS table_name, c.listing_id, c.rows, v.versions
FROM homeaway_scrape_counts c JOIN homeaway_scrape_versions v ON c.listing_id = v.listing_id
WHERE c.listing_id IS NOT NULL AND c.rows >= 2
UNION ALL
SELECT 'booking_scrape' AS table_name, c.listing_id, c.rows, v.versions
FROM booking_scrape_counts c JOIN booking_scrape_versions v ON c.listing_id = v.listing_id
WHERE c.listing_id IS NOT NULL AND c.rows >= 2
