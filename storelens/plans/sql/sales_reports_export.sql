-- Rows written per exported report.
SELECT 'category_ranking' AS export, COUNT(*) AS n_rows
FROM (SELECT DISTINCT p.product_id FROM purchases p JOIN products pr ON p.product_id = pr.product_id) AS r
UNION ALL
SELECT 'monthly_spend', COUNT(*)
FROM (SELECT DISTINCT strftime(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END, '%Y-%m') AS month, customer_id FROM purchases) AS m
UNION ALL
SELECT 'order_history', COUNT(*) FROM purchases
