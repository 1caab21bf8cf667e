-- Shoppers who never appear in purchases.
SELECT s.customer_id, s.name FROM shoppers s
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = TRY_CAST(trim(s.customer_id) AS BIGINT))
