-- Listing coordinates as doubles: after the NA token and a trim of characters up to U+0020, a
-- plain decimal literal (optional sign, fraction and exponent) within [-90, 90] for lat and
-- [-180, 180] for lng, else NULL.
WITH texts AS (
    SELECT
        CASE WHEN listing_id = 'NA' THEN NULL ELSE listing_id END AS listing_id,
        regexp_replace(CASE WHEN lat = 'NA' THEN NULL ELSE lat END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS lat_text,
        regexp_replace(CASE WHEN lng = 'NA' THEN NULL ELSE lng END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS lng_text
    FROM listings
)
SELECT
    listing_id,
    CASE WHEN regexp_full_match(lat_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND TRY_CAST(lat_text AS DOUBLE) BETWEEN -90 AND 90
        THEN TRY_CAST(lat_text AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(lng_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND TRY_CAST(lng_text AS DOUBLE) BETWEEN -180 AND 180
        THEN TRY_CAST(lng_text AS DOUBLE) END AS lng
FROM texts
