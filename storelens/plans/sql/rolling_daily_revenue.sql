-- Daily rows and exact revenue, with the trailing seven-day total.
WITH priced AS (
    SELECT order_id, customer_id, product_id, quantity, unit_price, discount, order_date, received_at,
           CAST(CAST(CASE WHEN abs(v) % 0.02 = 0.005 THEN v - sign(v) * 0.005 ELSE round(v, 2) END
                     AS DECIMAL(18, 2)) AS DOUBLE) AS total_price
    FROM (SELECT *, CAST(CAST(quantity * unit_price * coalesce(discount, 1.0) AS VARCHAR) AS DECIMAL(38, 18)) AS v
          FROM purchases) AS raw
), daily AS (
    SELECT CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS order_day, COUNT(*) AS n_orders, SUM(CAST(total_price AS DECIMAL(38, 2))) AS rev
    FROM priced WHERE CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END IS NOT NULL GROUP BY 1
)
SELECT order_day, n_orders, CAST(rev AS DOUBLE) AS revenue,
       CAST(SUM(rev) OVER (ORDER BY order_day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DOUBLE) AS revenue_7d
FROM daily
