-- Buyers, rows and exact spend per province of known customers.
WITH priced AS (
    SELECT order_id, customer_id, product_id, quantity, unit_price, discount, order_date, received_at,
           CAST(CAST(CASE WHEN abs(v) % 0.02 = 0.005 THEN v - sign(v) * 0.005 ELSE round(v, 2) END
                     AS DECIMAL(18, 2)) AS DOUBLE) AS total_price
    FROM (SELECT *, CAST(CAST(quantity * unit_price * coalesce(discount, 1.0) AS VARCHAR) AS DECIMAL(38, 18)) AS v
          FROM purchases) AS raw
)
SELECT upper(s.province) AS province, COUNT(DISTINCT p.customer_id) AS n_customers, COUNT(*) AS n_orders,
       CAST(SUM(CAST(p.total_price AS DECIMAL(38, 2))) AS DOUBLE) AS total_spent
FROM priced p JOIN shoppers s ON TRY_CAST(trim(s.customer_id) AS BIGINT) = p.customer_id
GROUP BY upper(s.province)
