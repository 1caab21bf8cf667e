-- Segment memberships of the cleaned listing.
WITH clean AS (
    SELECT app_id, app, coalesce(CASE WHEN regexp_full_match(trim(rating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(rating) AS DOUBLE) END, 0.0) AS rating, coalesce(type, 'Unknown') AS type, installs, price, android_ver,
           coalesce(android_ver = 'Varies with device', false) AS varies_with_device,
           CASE WHEN CASE WHEN regexp_full_match(trim(installs), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(installs) AS DOUBLE) END < 50000 THEN 'Low'
                WHEN CASE WHEN regexp_full_match(trim(installs), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(installs) AS DOUBLE) END < 1000000 THEN 'Medium'
                WHEN CASE WHEN regexp_full_match(trim(installs), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(installs) AS DOUBLE) END < 50000000 THEN 'High'
                ELSE 'Very high' END AS download_tier
    FROM store_apps WHERE app <> 'Lumen Frame Photo Hub'
)
SELECT app_id, 'top_rated' AS segment FROM clean WHERE rating >= 4.5 AND download_tier = 'Very high'
UNION ALL SELECT app_id, 'free_popular' FROM clean WHERE type = 'Free' AND download_tier = 'Very high'
UNION ALL SELECT app_id, 'cheap' FROM clean WHERE CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(price) AS DOUBLE) END <= 13
UNION ALL SELECT app_id, 'sample' FROM clean WHERE CAST(('0x' || substr(md5('123:' || CAST(app_id AS VARCHAR)), 1, 8)) AS BIGINT) < 0.1 * 2 ^ 32
