-- The booking_scrape table cleaned for filling: null token, coordinates validated into doubles,
-- other columns unchanged.
SELECT
    CASE WHEN listing_id = 'null' THEN NULL ELSE listing_id END AS listing_id,
    CASE WHEN regexp_full_match(regexp_replace(CASE WHEN lat = 'null' THEN NULL ELSE lat END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND TRY_CAST(regexp_replace(CASE WHEN lat = 'null' THEN NULL ELSE lat END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) BETWEEN -90 AND 90
        THEN TRY_CAST(regexp_replace(CASE WHEN lat = 'null' THEN NULL ELSE lat END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(regexp_replace(CASE WHEN lng = 'null' THEN NULL ELSE lng END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND TRY_CAST(regexp_replace(CASE WHEN lng = 'null' THEN NULL ELSE lng END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) BETWEEN -180 AND 180
        THEN TRY_CAST(regexp_replace(CASE WHEN lng = 'null' THEN NULL ELSE lng END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lng
FROM booking_scrape
