-- The app listing with ratings, installs and prices as numbers.
WITH trimmed AS (
    SELECT app_id, app, android_ver, trim(rating) AS rating, trim(type) AS type, trim(installs) AS installs, trim(price) AS price
    FROM store_apps
)
SELECT app_id, app,
       CASE WHEN regexp_full_match(rating, '\d+(\.\d+)?') AND TRY_CAST(rating AS DOUBLE) BETWEEN 1 AND 5 THEN TRY_CAST(rating AS DOUBLE) END AS rating,
       CASE WHEN type IN ('Free', 'Paid') THEN type END AS type,
       CASE WHEN regexp_full_match(installs, '(\d+|\d{1,3}(,\d{3})+)\+?') THEN TRY_CAST(regexp_replace(installs, '[,+]', '', 'g') AS BIGINT) END AS installs,
       CASE WHEN regexp_full_match(price, '\$?\d+(\.\d+)?') THEN TRY_CAST(ltrim(price, '$') AS DOUBLE) END AS price,
       android_ver
FROM trimmed
