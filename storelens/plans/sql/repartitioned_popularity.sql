-- Purchase rows per product, computed after spreading rows over partitions; equals product popularity.
SELECT product_id, COUNT(*) AS times_ordered
FROM purchases GROUP BY product_id
ORDER BY times_ordered DESC, product_id
