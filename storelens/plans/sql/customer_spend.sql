-- Exact sum of each customer's order totals.
WITH priced AS (
    SELECT order_id, customer_id, product_id, quantity, unit_price, discount, order_date, received_at,
           CAST(CAST(CASE WHEN abs(v) % 0.02 = 0.005 THEN v - sign(v) * 0.005 ELSE round(v, 2) END
                     AS DECIMAL(18, 2)) AS DOUBLE) AS total_price
    FROM (SELECT *, CAST(CAST(quantity * unit_price * coalesce(discount, 1.0) AS VARCHAR) AS DECIMAL(38, 18)) AS v
          FROM purchases) AS raw
)
SELECT customer_id, CAST(SUM(CAST(total_price AS DECIMAL(38, 2))) AS DOUBLE) AS total_paid
FROM priced GROUP BY customer_id
