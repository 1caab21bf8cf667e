-- Purchase rows per month of the year, years pooled; undated rows form a NULL month.
SELECT COUNT(*) AS n_orders, CAST(month(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END) AS INTEGER) AS month
FROM purchases GROUP BY 2 ORDER BY 2 NULLS FIRST
