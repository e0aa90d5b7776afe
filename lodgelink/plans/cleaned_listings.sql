-- The cleaned listings export: NA token; trimmed attributes and calendar values (characters up to
-- U+0020); zipcode and platform upper-cased, then trimmed; coordinates validated into doubles.
SELECT
    CASE WHEN listing_id = 'NA' THEN NULL ELSE listing_id END AS listing_id,
    CASE WHEN url = 'NA' THEN NULL ELSE url END AS url,
    CASE WHEN title = 'NA' THEN NULL ELSE title END AS title,
    regexp_replace(upper(CASE WHEN platform = 'NA' THEN NULL ELSE platform END), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS platform,
    regexp_replace(upper(CASE WHEN zipcode = 'NA' THEN NULL ELSE zipcode END), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS zipcode,
    CASE WHEN regexp_full_match(regexp_replace(CASE WHEN lat = 'NA' THEN NULL ELSE lat END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND TRY_CAST(regexp_replace(CASE WHEN lat = 'NA' THEN NULL ELSE lat END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) BETWEEN -90 AND 90
        THEN TRY_CAST(regexp_replace(CASE WHEN lat = 'NA' THEN NULL ELSE lat END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(regexp_replace(CASE WHEN lng = 'NA' THEN NULL ELSE lng END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND TRY_CAST(regexp_replace(CASE WHEN lng = 'NA' THEN NULL ELSE lng END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) BETWEEN -180 AND 180
        THEN TRY_CAST(regexp_replace(CASE WHEN lng = 'NA' THEN NULL ELSE lng END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lng,
    regexp_replace(CASE WHEN bedrooms = 'NA' THEN NULL ELSE bedrooms END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS bedrooms,
    regexp_replace(CASE WHEN bathrooms = 'NA' THEN NULL ELSE bathrooms END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS bathrooms,
    regexp_replace(CASE WHEN beds = 'NA' THEN NULL ELSE beds END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS beds,
    regexp_replace(CASE WHEN capacity = 'NA' THEN NULL ELSE capacity END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS capacity,
    regexp_replace(CASE WHEN adr = 'NA' THEN NULL ELSE adr END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS adr,
    regexp_replace(CASE WHEN avg_occ = 'NA' THEN NULL ELSE avg_occ END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS avg_occ,
    regexp_replace(CASE WHEN pm_domain_name = 'NA' THEN NULL ELSE pm_domain_name END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pm_domain_name,
    regexp_replace(CASE WHEN nights_2026_01 = 'NA' THEN NULL ELSE nights_2026_01 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS nights_2026_01,
    regexp_replace(CASE WHEN nights_2026_02 = 'NA' THEN NULL ELSE nights_2026_02 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS nights_2026_02,
    regexp_replace(CASE WHEN nights_2026_03 = 'NA' THEN NULL ELSE nights_2026_03 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS nights_2026_03,
    regexp_replace(CASE WHEN nights_2026_04 = 'NA' THEN NULL ELSE nights_2026_04 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS nights_2026_04,
    regexp_replace(CASE WHEN nights_2026_05 = 'NA' THEN NULL ELSE nights_2026_05 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS nights_2026_05,
    regexp_replace(CASE WHEN nights_2026_06 = 'NA' THEN NULL ELSE nights_2026_06 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS nights_2026_06,
    regexp_replace(CASE WHEN nights_2026_07 = 'NA' THEN NULL ELSE nights_2026_07 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS nights_2026_07,
    regexp_replace(CASE WHEN nights_2026_08 = 'NA' THEN NULL ELSE nights_2026_08 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS nights_2026_08,
    regexp_replace(CASE WHEN nights_2026_09 = 'NA' THEN NULL ELSE nights_2026_09 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS nights_2026_09,
    regexp_replace(CASE WHEN nights_2026_10 = 'NA' THEN NULL ELSE nights_2026_10 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS nights_2026_10,
    regexp_replace(CASE WHEN nights_2026_11 = 'NA' THEN NULL ELSE nights_2026_11 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS nights_2026_11,
    regexp_replace(CASE WHEN nights_2026_12 = 'NA' THEN NULL ELSE nights_2026_12 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS nights_2026_12
FROM listings
