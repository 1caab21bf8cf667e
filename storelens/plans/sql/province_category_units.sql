-- Units and rows per province and category, for known customers and products.
SELECT upper(s.province) AS province, pr.category, CAST(SUM(p.quantity) AS BIGINT) AS units_sold, COUNT(*) AS n_orders
FROM purchases p
JOIN products pr ON p.product_id = pr.product_id
JOIN shoppers s ON TRY_CAST(trim(s.customer_id) AS BIGINT) = p.customer_id
GROUP BY ALL
