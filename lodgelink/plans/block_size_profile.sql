-- Per zipcode block of the prepared listings: rows, platforms, rows of the largest platform and
-- ordered cross-platform pairs. A prepared row is a listing row repeated once per combination of
-- its HOMEAWAY and BOOKING scrape rows; keys are upper-cased, then trimmed of characters up to U+0020.
WITH raw AS (
    SELECT
        CASE WHEN listing_id = 'NA' THEN NULL ELSE listing_id END AS listing_id,
        CASE WHEN zipcode = 'NA' THEN NULL ELSE zipcode END AS zipcode,
        CASE WHEN platform = 'NA' THEN NULL ELSE platform END AS platform
    FROM listings
),
keys AS (
    SELECT
        listing_id,
        regexp_replace(upper(zipcode), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS zipcode,
        regexp_replace(upper(platform), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS platform
    FROM raw
),
homeaway_copies AS (SELECT listing_id, count(*) AS n FROM homeaway_scrape GROUP BY listing_id),
booking_copies AS (SELECT listing_id, count(*) AS n FROM booking_scrape GROUP BY listing_id),
prepared AS (
    SELECT k.zipcode, k.platform, coalesce(h.n, 1) * coalesce(b.n, 1) AS copies
    FROM keys k
    LEFT JOIN homeaway_copies h ON k.listing_id = h.listing_id
    LEFT JOIN booking_copies b ON k.listing_id = b.listing_id
),
per_platform AS (
    SELECT zipcode, platform, sum(copies) AS n
    FROM prepared
    WHERE zipcode IS NOT NULL AND platform IS NOT NULL
    GROUP BY zipcode, platform
),
profile AS (
    SELECT
        zipcode,
        CAST(sum(n) AS BIGINT) AS rows,
        CAST(count(*) AS INTEGER) AS platforms,
        CAST(max(n) AS BIGINT) AS largest_platform_rows,
        CAST(sum(n) * sum(n) - sum(n * n) AS BIGINT) AS ordered_pairs
    FROM per_platform
    GROUP BY zipcode
)
SELECT * FROM profile
