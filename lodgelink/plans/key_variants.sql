-- For zipcode and platform: each cleaned value (NA token, upper-case, trim of characters up to
-- U+0020) with the sorted distinct raw spellings behind it and the rows carrying it.
WITH raw AS (
    SELECT CASE WHEN zipcode = 'NA' THEN NULL ELSE zipcode END AS zipcode, CASE WHEN platform = 'NA' THEN NULL ELSE platform END AS platform FROM listings
),
spellings AS (
    SELECT 'zipcode' AS "column", regexp_replace(upper(zipcode), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS value, zipcode AS raw
    FROM raw WHERE zipcode IS NOT NULL
    UNION ALL
    SELECT 'platform' AS "column", regexp_replace(upper(platform), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS value, platform AS raw
    FROM raw WHERE platform IS NOT NULL
)
SELECT "column", value, array_agg(DISTINCT raw ORDER BY raw) AS raw_values, CAST(count(*) AS BIGINT) AS rows
FROM spellings
GROUP BY "column", value
