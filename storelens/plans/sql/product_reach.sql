-- Exact distinct buyers per product.
SELECT product_id, COUNT(DISTINCT customer_id) AS n_customers
FROM purchases GROUP BY product_id ORDER BY n_customers DESC, product_id
