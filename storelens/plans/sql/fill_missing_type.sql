-- A missing type becomes 'Unknown'.
SELECT app_id, app, rating, coalesce(type, 'Unknown') AS type, installs, price, android_ver FROM store_apps
