-- Rows and exact revenue per category and calendar month.
WITH priced AS (
    SELECT order_id, customer_id, product_id, quantity, unit_price, discount, order_date, received_at,
           CAST(CAST(CASE WHEN abs(v) % 0.02 = 0.005 THEN v - sign(v) * 0.005 ELSE round(v, 2) END
                     AS DECIMAL(18, 2)) AS DOUBLE) AS total_price
    FROM (SELECT *, CAST(CAST(quantity * unit_price * coalesce(discount, 1.0) AS VARCHAR) AS DECIMAL(38, 18)) AS v
          FROM purchases) AS raw
)
SELECT pr.category, strftime(CASE WHEN regexp_full_match(p.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(p.order_date AS DATE) END, '%Y-%m') AS month, COUNT(*) AS n_orders,
       CAST(SUM(CAST(p.total_price AS DECIMAL(38, 2))) AS DOUBLE) AS revenue
FROM priced p JOIN products pr ON p.product_id = pr.product_id
GROUP BY ALL
