-- Kaplan-Meier curve of the days until customers order from a category again.
WITH priced AS (
    SELECT *, CAST(CASE WHEN abs(v) % 0.02 = 0.005 THEN v - sign(v) * 0.005 ELSE round(v, 2) END AS DECIMAL(18, 2)) AS total,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS day
    FROM (SELECT *, CAST(CAST(quantity * unit_price * coalesce(discount, 1.0) AS VARCHAR) AS DECIMAL(38, 18)) AS v FROM purchases) AS raw
), latest AS (
    SELECT * FROM (SELECT * FROM priced QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1) WHERE day IS NOT NULL
), dates AS (
    SELECT DISTINCT customer_id, category, day FROM latest JOIN products USING (product_id) WHERE day <= DATE '2025-12-31'
), waits AS (
    SELECT category, lead(day) OVER (PARTITION BY customer_id, category ORDER BY day) AS later,
           coalesce(lead(day) OVER (PARTITION BY customer_id, category ORDER BY day), DATE '2025-12-31') - day AS days
    FROM dates
), lengths AS (
    SELECT category, days, COUNT(*) AS n, COUNT(later) AS n_returned FROM waits GROUP BY ALL
), waiting AS (
    SELECT *, SUM(n) OVER (PARTITION BY category ORDER BY days DESC)::BIGINT AS n_waiting FROM lengths
)
SELECT category, days::INT AS days, n_waiting, n_returned,
       product(1 - n_returned / n_waiting) OVER (PARTITION BY category ORDER BY days) AS share_waiting
FROM waiting WHERE n_returned > 0
