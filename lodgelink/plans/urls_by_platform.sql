-- Distinct (platform, listing_id, url) of the listings export with both ids present, the platform
-- upper-cased and trimmed of characters up to U+0020; listing_id and url as stored.
SELECT DISTINCT platform, listing_id, url
FROM (
    SELECT
        regexp_replace(upper(CASE WHEN platform = 'NA' THEN NULL ELSE platform END), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS platform,
        CASE WHEN listing_id = 'NA' THEN NULL ELSE listing_id END AS listing_id,
        CASE WHEN url = 'NA' THEN NULL ELSE url END AS url
    FROM listings
)
WHERE listing_id IS NOT NULL AND url IS NOT NULL AND platform IS NOT NULL
