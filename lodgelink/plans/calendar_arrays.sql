-- Per listings row: listing_id (NA token applied) and the calendar columns in order as one
-- integer array; each value, trimmed of characters up to U+0020, is read when it is a plain
-- decimal literal and truncated toward zero on its text, else NULL (also beyond 32 bits).
SELECT
    CASE WHEN listing_id = 'NA' THEN NULL ELSE listing_id END AS listing_id,
    [
        CASE WHEN regexp_full_match(regexp_replace(CASE WHEN nights_2026_01 = 'NA' THEN NULL ELSE nights_2026_01 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(regexp_extract(regexp_replace(CASE WHEN nights_2026_01 = 'NA' THEN NULL ELSE nights_2026_01 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?)', 1) || CASE WHEN regexp_extract(regexp_replace(CASE WHEN nights_2026_01 = 'NA' THEN NULL ELSE nights_2026_01 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(regexp_replace(CASE WHEN nights_2026_01 = 'NA' THEN NULL ELSE nights_2026_01 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) END AS INTEGER) END,
        CASE WHEN regexp_full_match(regexp_replace(CASE WHEN nights_2026_02 = 'NA' THEN NULL ELSE nights_2026_02 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(regexp_extract(regexp_replace(CASE WHEN nights_2026_02 = 'NA' THEN NULL ELSE nights_2026_02 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?)', 1) || CASE WHEN regexp_extract(regexp_replace(CASE WHEN nights_2026_02 = 'NA' THEN NULL ELSE nights_2026_02 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(regexp_replace(CASE WHEN nights_2026_02 = 'NA' THEN NULL ELSE nights_2026_02 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) END AS INTEGER) END,
        CASE WHEN regexp_full_match(regexp_replace(CASE WHEN nights_2026_03 = 'NA' THEN NULL ELSE nights_2026_03 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(regexp_extract(regexp_replace(CASE WHEN nights_2026_03 = 'NA' THEN NULL ELSE nights_2026_03 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?)', 1) || CASE WHEN regexp_extract(regexp_replace(CASE WHEN nights_2026_03 = 'NA' THEN NULL ELSE nights_2026_03 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(regexp_replace(CASE WHEN nights_2026_03 = 'NA' THEN NULL ELSE nights_2026_03 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) END AS INTEGER) END,
        CASE WHEN regexp_full_match(regexp_replace(CASE WHEN nights_2026_04 = 'NA' THEN NULL ELSE nights_2026_04 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(regexp_extract(regexp_replace(CASE WHEN nights_2026_04 = 'NA' THEN NULL ELSE nights_2026_04 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?)', 1) || CASE WHEN regexp_extract(regexp_replace(CASE WHEN nights_2026_04 = 'NA' THEN NULL ELSE nights_2026_04 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(regexp_replace(CASE WHEN nights_2026_04 = 'NA' THEN NULL ELSE nights_2026_04 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) END AS INTEGER) END,
        CASE WHEN regexp_full_match(regexp_replace(CASE WHEN nights_2026_05 = 'NA' THEN NULL ELSE nights_2026_05 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(regexp_extract(regexp_replace(CASE WHEN nights_2026_05 = 'NA' THEN NULL ELSE nights_2026_05 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?)', 1) || CASE WHEN regexp_extract(regexp_replace(CASE WHEN nights_2026_05 = 'NA' THEN NULL ELSE nights_2026_05 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(regexp_replace(CASE WHEN nights_2026_05 = 'NA' THEN NULL ELSE nights_2026_05 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) END AS INTEGER) END,
        CASE WHEN regexp_full_match(regexp_replace(CASE WHEN nights_2026_06 = 'NA' THEN NULL ELSE nights_2026_06 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(regexp_extract(regexp_replace(CASE WHEN nights_2026_06 = 'NA' THEN NULL ELSE nights_2026_06 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?)', 1) || CASE WHEN regexp_extract(regexp_replace(CASE WHEN nights_2026_06 = 'NA' THEN NULL ELSE nights_2026_06 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(regexp_replace(CASE WHEN nights_2026_06 = 'NA' THEN NULL ELSE nights_2026_06 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) END AS INTEGER) END,
        CASE WHEN regexp_full_match(regexp_replace(CASE WHEN nights_2026_07 = 'NA' THEN NULL ELSE nights_2026_07 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(regexp_extract(regexp_replace(CASE WHEN nights_2026_07 = 'NA' THEN NULL ELSE nights_2026_07 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?)', 1) || CASE WHEN regexp_extract(regexp_replace(CASE WHEN nights_2026_07 = 'NA' THEN NULL ELSE nights_2026_07 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(regexp_replace(CASE WHEN nights_2026_07 = 'NA' THEN NULL ELSE nights_2026_07 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) END AS INTEGER) END,
        CASE WHEN regexp_full_match(regexp_replace(CASE WHEN nights_2026_08 = 'NA' THEN NULL ELSE nights_2026_08 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(regexp_extract(regexp_replace(CASE WHEN nights_2026_08 = 'NA' THEN NULL ELSE nights_2026_08 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?)', 1) || CASE WHEN regexp_extract(regexp_replace(CASE WHEN nights_2026_08 = 'NA' THEN NULL ELSE nights_2026_08 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(regexp_replace(CASE WHEN nights_2026_08 = 'NA' THEN NULL ELSE nights_2026_08 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) END AS INTEGER) END,
        CASE WHEN regexp_full_match(regexp_replace(CASE WHEN nights_2026_09 = 'NA' THEN NULL ELSE nights_2026_09 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(regexp_extract(regexp_replace(CASE WHEN nights_2026_09 = 'NA' THEN NULL ELSE nights_2026_09 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?)', 1) || CASE WHEN regexp_extract(regexp_replace(CASE WHEN nights_2026_09 = 'NA' THEN NULL ELSE nights_2026_09 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(regexp_replace(CASE WHEN nights_2026_09 = 'NA' THEN NULL ELSE nights_2026_09 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) END AS INTEGER) END,
        CASE WHEN regexp_full_match(regexp_replace(CASE WHEN nights_2026_10 = 'NA' THEN NULL ELSE nights_2026_10 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(regexp_extract(regexp_replace(CASE WHEN nights_2026_10 = 'NA' THEN NULL ELSE nights_2026_10 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?)', 1) || CASE WHEN regexp_extract(regexp_replace(CASE WHEN nights_2026_10 = 'NA' THEN NULL ELSE nights_2026_10 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(regexp_replace(CASE WHEN nights_2026_10 = 'NA' THEN NULL ELSE nights_2026_10 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) END AS INTEGER) END,
        CASE WHEN regexp_full_match(regexp_replace(CASE WHEN nights_2026_11 = 'NA' THEN NULL ELSE nights_2026_11 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(regexp_extract(regexp_replace(CASE WHEN nights_2026_11 = 'NA' THEN NULL ELSE nights_2026_11 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?)', 1) || CASE WHEN regexp_extract(regexp_replace(CASE WHEN nights_2026_11 = 'NA' THEN NULL ELSE nights_2026_11 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(regexp_replace(CASE WHEN nights_2026_11 = 'NA' THEN NULL ELSE nights_2026_11 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) END AS INTEGER) END,
        CASE WHEN regexp_full_match(regexp_replace(CASE WHEN nights_2026_12 = 'NA' THEN NULL ELSE nights_2026_12 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(regexp_extract(regexp_replace(CASE WHEN nights_2026_12 = 'NA' THEN NULL ELSE nights_2026_12 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?)', 1) || CASE WHEN regexp_extract(regexp_replace(CASE WHEN nights_2026_12 = 'NA' THEN NULL ELSE nights_2026_12 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(regexp_replace(CASE WHEN nights_2026_12 = 'NA' THEN NULL ELSE nights_2026_12 END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]*)', 1) END AS INTEGER) END
    ] AS calendar
FROM listings
