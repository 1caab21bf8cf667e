-- Recency, frequency and monetary scores 1..5 for every dated buyer, as of 2025-12-31.
WITH priced AS (
    SELECT order_id, customer_id, product_id, quantity, unit_price, discount, order_date, received_at,
           CAST(CAST(CASE WHEN abs(v) % 0.02 = 0.005 THEN v - sign(v) * 0.005 ELSE round(v, 2) END
                     AS DECIMAL(18, 2)) AS DOUBLE) AS total_price
    FROM (SELECT *, CAST(CAST(quantity * unit_price * coalesce(discount, 1.0) AS VARCHAR) AS DECIMAL(38, 18)) AS v
          FROM purchases) AS raw
), c AS (
    SELECT customer_id, max(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END) AS latest, COUNT(*) AS frequency,
           SUM(CAST(total_price AS DECIMAL(38, 2))) AS spent
    FROM priced GROUP BY customer_id HAVING max(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END) IS NOT NULL
), f AS (
    SELECT customer_id, CAST(DATE '2025-12-31' - latest AS INTEGER) AS recency_days, frequency,
           CAST(coalesce(spent, 0) AS DOUBLE) AS monetary
    FROM c
), r AS (
    SELECT *, COUNT(*) OVER () AS n,
           rank() OVER (ORDER BY recency_days DESC) - 1 AS rb,
           rank() OVER (ORDER BY frequency) - 1 AS fb,
           rank() OVER (ORDER BY monetary) - 1 AS mb
    FROM f
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * rb / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * fb / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * mb / n) AS INTEGER) AS m_score
FROM r
