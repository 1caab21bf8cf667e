-- Purchase rows per product, most ordered first.
SELECT product_id, COUNT(*) AS times_ordered
FROM purchases GROUP BY product_id
ORDER BY times_ordered DESC, product_id
