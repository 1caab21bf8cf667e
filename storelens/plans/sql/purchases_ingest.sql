-- Distinct purchase rows that pass every check, with the order date as a date.
SELECT DISTINCT order_id, customer_id, product_id, quantity, unit_price, d AS order_date, discount, comment, received_at
FROM (SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS d FROM purchases) AS x
WHERE d IS NOT NULL
  AND quantity IS NOT NULL AND quantity >= 1
  AND unit_price IS NOT NULL AND unit_price >= 0
  AND (discount IS NULL OR (discount > 0 AND discount <= 1))
