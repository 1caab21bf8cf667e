-- Matched purchase rows per category (a NULL category counts 0).
SELECT pr.category, COUNT(pr.category) AS times_ordered
FROM purchases p JOIN products pr ON p.product_id = pr.product_id
GROUP BY pr.category
