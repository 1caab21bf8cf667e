-- Review sentiment per download tier over (listing, review) pairs with the same name.
WITH clean AS (
    SELECT app_id, app, coalesce(CASE WHEN regexp_full_match(trim(rating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(rating) AS DOUBLE) END, 0.0) AS rating, coalesce(type, 'Unknown') AS type, installs, price, android_ver,
           coalesce(android_ver = 'Varies with device', false) AS varies_with_device,
           CASE WHEN CASE WHEN regexp_full_match(trim(installs), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(installs) AS DOUBLE) END < 50000 THEN 'Low'
                WHEN CASE WHEN regexp_full_match(trim(installs), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(installs) AS DOUBLE) END < 1000000 THEN 'Medium'
                WHEN CASE WHEN regexp_full_match(trim(installs), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(installs) AS DOUBLE) END < 50000000 THEN 'High'
                ELSE 'Very high' END AS download_tier
    FROM store_apps WHERE app <> 'Lumen Frame Photo Hub'
)
SELECT c.download_tier, COUNT(*) AS n_pairs, COUNT(*) FILTER (WHERE r.sentiment = 'Positive') AS n_positive,
       CAST(SUM(CAST(CAST(r.sentiment_polarity AS VARCHAR) AS DECIMAL(38, 10))) AS DOUBLE) / COUNT(r.sentiment_polarity) AS mean_polarity
FROM clean c JOIN app_reviews r ON c.app = r.app
GROUP BY c.download_tier
