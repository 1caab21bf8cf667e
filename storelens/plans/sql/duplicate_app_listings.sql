-- App names on two or more listings.
SELECT app, COUNT(*) AS n_listings, list_sort(list(app_id)) AS app_ids, COUNT(DISTINCT rating) AS n_distinct_ratings
FROM store_apps WHERE app IS NOT NULL GROUP BY app HAVING COUNT(*) >= 2
