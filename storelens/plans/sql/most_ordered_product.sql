-- The product on the most purchase rows; smallest id on a tie.
SELECT product_id, COUNT(*) AS times_ordered
FROM purchases GROUP BY product_id
ORDER BY times_ordered DESC, product_id
LIMIT 1
