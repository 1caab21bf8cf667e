-- Numeric rating; missing or unreadable ratings become 0.
SELECT app_id, app, coalesce(CASE WHEN regexp_full_match(trim(rating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(rating) AS DOUBLE) END, 0.0) AS rating, type, installs, price, android_ver FROM store_apps
