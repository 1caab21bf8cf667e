-- Buyers per category who ordered the same product again 1 to 90 days after first ordering it.
WITH priced AS (
    SELECT *, CAST(CAST(CASE WHEN abs(v) % 0.02 = 0.005 THEN v - sign(v) * 0.005 ELSE round(v, 2) END AS DECIMAL(18, 2)) AS DOUBLE) AS total_price,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS day
    FROM (SELECT *, CAST(CAST(quantity * unit_price * coalesce(discount, 1.0) AS VARCHAR) AS DECIMAL(38, 18)) AS v FROM purchases) AS raw
), latest AS (
    SELECT * FROM priced QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1
), firsts AS (
    SELECT customer_id, product_id, day, min(day) OVER (PARTITION BY customer_id, product_id) AS first_day
    FROM latest WHERE day IS NOT NULL
), buyers AS (
    SELECT category, customer_id, bool_or(day > first_day AND day <= first_day + 90) AS again
    FROM firsts JOIN products USING (product_id) GROUP BY ALL
)
SELECT category, COUNT(*) AS n_buyers, COUNT(*) FILTER (again) AS n_repeat_buyers,
       COUNT(*) FILTER (again) / COUNT(*) AS repeat_rate
FROM buyers GROUP BY category
