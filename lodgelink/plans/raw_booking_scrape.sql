-- The booking_scrape table as text with the null token applied: a value exactly 'null' becomes NULL.
SELECT
    CASE WHEN listing_id = 'null' THEN NULL ELSE listing_id END AS listing_id,
    CASE WHEN lat = 'null' THEN NULL ELSE lat END AS lat,
    CASE WHEN lng = 'null' THEN NULL ELSE lng END AS lng
FROM booking_scrape
