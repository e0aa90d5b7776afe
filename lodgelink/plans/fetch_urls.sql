-- The URL each stored page's scraper fetches: BOOKING ids (prefix BOO) cut at the first '?',
-- every other URL unchanged.
SELECT
    page_id,
    listing_id,
    CASE WHEN starts_with(listing_id, 'BOO') THEN split_part(url, '?', 1) ELSE url END AS fetch_url
FROM rental_pages
