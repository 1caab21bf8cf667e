-- Baskets per month by their numbers of orders and of distinct products.
WITH priced AS (
    SELECT *, CAST(CAST(CASE WHEN abs(v) % 0.02 = 0.005 THEN v - sign(v) * 0.005 ELSE round(v, 2) END AS DECIMAL(18, 2)) AS DOUBLE) AS total_price,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS day
    FROM (SELECT *, CAST(CAST(quantity * unit_price * coalesce(discount, 1.0) AS VARCHAR) AS DECIMAL(38, 18)) AS v FROM purchases) AS raw
), latest AS (
    SELECT * FROM priced QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1
), baskets AS (
    SELECT customer_id, day, COUNT(*) AS n_orders, COUNT(DISTINCT product_id) AS n_products
    FROM latest WHERE day IS NOT NULL GROUP BY ALL
)
SELECT strftime(day, '%Y-%m') AS month, n_orders, n_products, COUNT(*) AS n_baskets FROM baskets GROUP BY ALL
