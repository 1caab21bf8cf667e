-- Consecutive-order gaps counted per bucket of days.
WITH gaps AS (
    SELECT customer_id, order_id, received_at, d AS order_date,
           CAST(d - lag(d) OVER (PARTITION BY customer_id ORDER BY d ASC NULLS FIRST, order_id, received_at) AS INTEGER) AS gap_days
    FROM (SELECT customer_id, order_id, received_at, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS d FROM purchases) AS x
)
SELECT CASE WHEN gap_days = 0 THEN '0' WHEN gap_days <= 7 THEN '1-7' WHEN gap_days <= 30 THEN '8-30'
            WHEN gap_days <= 90 THEN '31-90' ELSE '91+' END AS bucket,
       COUNT(*) AS n_gaps
FROM gaps WHERE gap_days IS NOT NULL GROUP BY 1
