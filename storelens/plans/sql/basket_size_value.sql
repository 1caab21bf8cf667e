-- Mean order total by the number of distinct products in a customer's orders of one day.
WITH priced AS (
    SELECT *, CAST(CASE WHEN abs(v) % 0.02 = 0.005 THEN v - sign(v) * 0.005 ELSE round(v, 2) END AS DECIMAL(18, 2)) AS total,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS day
    FROM (SELECT *, CAST(CAST(quantity * unit_price * coalesce(discount, 1.0) AS VARCHAR) AS DECIMAL(38, 18)) AS v FROM purchases) AS raw
), latest AS (
    SELECT * FROM (SELECT * FROM priced QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1) WHERE day IS NOT NULL
), baskets AS (
    SELECT customer_id, day, COUNT(DISTINCT product_id) AS n_products, COUNT(*) AS n, SUM(total) AS paid, COUNT(total) AS priced FROM latest GROUP BY ALL
), means AS (
    SELECT n_products, COUNT(*) AS n_baskets, SUM(n)::BIGINT AS n_orders, (SUM(paid) * 100)::HUGEINT AS cents, SUM(priced)::HUGEINT AS k FROM baskets GROUP BY n_products
)
SELECT n_products, n_baskets, n_orders,
       CASE WHEN k > 0 THEN (cents // k + CASE WHEN 2 * (cents % k) > k OR (2 * (cents % k) = k AND (cents // k) % 2 = 1) THEN 1 ELSE 0 END) / 100 END AS mean_order_total
FROM means
