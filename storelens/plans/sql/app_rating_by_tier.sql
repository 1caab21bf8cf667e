-- Listings, rated listings and mean real rating per download tier and type.
WITH clean AS (
    SELECT app_id, app, coalesce(CASE WHEN regexp_full_match(trim(rating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(rating) AS DOUBLE) END, 0.0) AS rating, coalesce(type, 'Unknown') AS type, installs, price, android_ver,
           coalesce(android_ver = 'Varies with device', false) AS varies_with_device,
           CASE WHEN CASE WHEN regexp_full_match(trim(installs), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(installs) AS DOUBLE) END < 50000 THEN 'Low'
                WHEN CASE WHEN regexp_full_match(trim(installs), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(installs) AS DOUBLE) END < 1000000 THEN 'Medium'
                WHEN CASE WHEN regexp_full_match(trim(installs), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(installs) AS DOUBLE) END < 50000000 THEN 'High'
                ELSE 'Very high' END AS download_tier
    FROM store_apps WHERE app <> 'Lumen Frame Photo Hub'
)
SELECT download_tier, type, COUNT(*) AS n_apps, COUNT(*) FILTER (WHERE rating > 0 AND rating <= 5) AS n_rated,
       CAST(SUM(CAST(CAST(rating AS VARCHAR) AS DECIMAL(38, 6))) FILTER (WHERE rating > 0 AND rating <= 5) AS DOUBLE)
       / COUNT(rating) FILTER (WHERE rating > 0 AND rating <= 5) AS mean_rating
FROM clean GROUP BY download_tier, type
