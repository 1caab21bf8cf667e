-- Pairs of products with at least 20 common buyers.
WITH b AS (SELECT DISTINCT customer_id, product_id FROM purchases)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS n_customers
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 20
