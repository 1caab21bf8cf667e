-- Days since the same customer's previous row.
WITH gaps AS (
    SELECT customer_id, order_id, received_at, d AS order_date,
           CAST(d - lag(d) OVER (PARTITION BY customer_id ORDER BY d ASC NULLS FIRST, order_id, received_at) AS INTEGER) AS gap_days
    FROM (SELECT customer_id, order_id, received_at, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS d FROM purchases) AS x
)
SELECT * FROM gaps
