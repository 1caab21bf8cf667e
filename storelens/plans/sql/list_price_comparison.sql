-- Amounts paid per product against the list prices in force on the order days.
WITH priced AS (
    SELECT *, CAST(CAST(CASE WHEN abs(v) % 0.02 = 0.005 THEN v - sign(v) * 0.005 ELSE round(v, 2) END AS DECIMAL(18, 2)) AS DOUBLE) AS total_price,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS day
    FROM (SELECT *, CAST(CAST(quantity * unit_price * coalesce(discount, 1.0) AS VARCHAR) AS DECIMAL(38, 18)) AS v FROM purchases) AS raw
), latest AS (
    SELECT * FROM priced QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1
), listed AS (
    SELECT o.*, (SELECT l.list_price FROM price_list l
                 WHERE l.product_id = o.product_id AND l.valid_from <= o.day AND l.list_price IS NOT NULL
                 ORDER BY l.valid_from DESC, l.price_id DESC LIMIT 1) AS list_price
    FROM latest o WHERE day IS NOT NULL AND total_price IS NOT NULL
), summed AS (
    SELECT product_id, COUNT(*) AS n_orders,
           CAST(SUM(quantity * CAST(list_price AS DECIMAL(18, 2))) AS DOUBLE) AS list_value,
           CAST(SUM(CAST(total_price AS DECIMAL(18, 2))) AS DOUBLE) AS paid
    FROM listed WHERE list_price IS NOT NULL GROUP BY product_id
)
SELECT *, CASE WHEN list_value <> 0 THEN paid / list_value END AS paid_share FROM summed
