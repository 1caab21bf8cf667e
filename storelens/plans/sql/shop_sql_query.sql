-- The best-earning product category of each province; ties all stay.
WITH priced AS (
    SELECT *, CAST(CAST(CASE WHEN abs(v) % 0.02 = 0.005 THEN v - sign(v) * 0.005 ELSE round(v, 2) END AS DECIMAL(18, 2)) AS DOUBLE) AS total_price,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS day
    FROM (SELECT *, CAST(CAST(quantity * unit_price * coalesce(discount, 1.0) AS VARCHAR) AS DECIMAL(38, 18)) AS v FROM purchases) AS raw
), earned AS (
    SELECT upper(s.province) AS province, p.category, SUM(CAST(total_price AS DECIMAL(18, 2))) AS revenue
    FROM priced o JOIN products p ON p.product_id = o.product_id
    JOIN shoppers s ON TRY_CAST(trim(s.customer_id) AS BIGINT) = o.customer_id
    WHERE p.category IS NOT NULL GROUP BY ALL HAVING revenue IS NOT NULL
)
SELECT province, category, CAST(revenue AS DOUBLE) AS revenue FROM earned
QUALIFY rank() OVER (PARTITION BY province ORDER BY revenue DESC) = 1
