-- Latest version of each order with its total, product and buyer's province.
WITH priced AS (
    SELECT *, CAST(CAST(CASE WHEN abs(v) % 0.02 = 0.005 THEN v - sign(v) * 0.005 ELSE round(v, 2) END AS DECIMAL(18, 2)) AS DOUBLE) AS total_price,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS day
    FROM (SELECT *, CAST(CAST(quantity * unit_price * coalesce(discount, 1.0) AS VARCHAR) AS DECIMAL(38, 18)) AS v FROM purchases) AS raw
), latest AS (
    SELECT * FROM priced QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1
), buyers AS (
    SELECT TRY_CAST(trim(customer_id) AS BIGINT) AS id, upper(province) AS province FROM shoppers
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(customer_id) AS BIGINT) ORDER BY customer_id) = 1
)
SELECT order_id, customer_id, o.product_id, day AS order_date, quantity, unit_price, discount, total_price,
       p.name AS product_name, p.category, b.province, received_at
FROM latest o LEFT JOIN products p ON p.product_id = o.product_id LEFT JOIN buyers b ON b.id = o.customer_id
