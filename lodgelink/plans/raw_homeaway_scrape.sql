-- The homeaway_scrape table as text with the null token applied: a value exactly 'null' becomes NULL.
SELECT
    CASE WHEN listing_id = 'null' THEN NULL ELSE listing_id END AS listing_id,
    CASE WHEN bathrooms = 'null' THEN NULL ELSE bathrooms END AS bathrooms,
    CASE WHEN bedrooms = 'null' THEN NULL ELSE bedrooms END AS bedrooms,
    CASE WHEN lat = 'null' THEN NULL ELSE lat END AS lat,
    CASE WHEN lng = 'null' THEN NULL ELSE lng END AS lng,
    CASE WHEN capacity = 'null' THEN NULL ELSE capacity END AS capacity
FROM homeaway_scrape
