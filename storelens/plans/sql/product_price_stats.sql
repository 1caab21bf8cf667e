-- Spread of the unit prices paid per product.
SELECT product_id, COUNT(unit_price) AS n_prices, min(unit_price) AS min_price, max(unit_price) AS max_price,
       CAST(SUM(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 6))) AS DOUBLE) / COUNT(unit_price) AS mean_price, median(unit_price) AS median_price
FROM purchases GROUP BY product_id
