-- Rows per customer and the mean day gap between consecutive dated rows.
SELECT customer_id, COUNT(*) AS n_orders,
       CASE WHEN COUNT(d) >= 2 THEN CAST(CAST(CASE WHEN abs(CAST(CAST((max(d) - min(d)) / (COUNT(d) - 1) AS VARCHAR) AS DECIMAL(38, 18))) % 0.02 = 0.005 THEN CAST(CAST((max(d) - min(d)) / (COUNT(d) - 1) AS VARCHAR) AS DECIMAL(38, 18)) - sign(CAST(CAST((max(d) - min(d)) / (COUNT(d) - 1) AS VARCHAR) AS DECIMAL(38, 18))) * 0.005 ELSE round(CAST(CAST((max(d) - min(d)) / (COUNT(d) - 1) AS VARCHAR) AS DECIMAL(38, 18)), 2) END AS DECIMAL(18, 2)) AS DOUBLE) END AS mean_gap_days
FROM (SELECT customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS d FROM purchases) AS x
GROUP BY customer_id
