-- Dated rows that arrived more than 7 days after their order date.
SELECT * FROM (
    SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS order_date, received_at,
           CAST(CAST(received_at AS DATE) - CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS INTEGER) AS days_late
    FROM purchases
) AS x WHERE order_date IS NOT NULL AND days_late > 7
