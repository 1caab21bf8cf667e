-- Customers who bought from both categories of a pair, and from either.
WITH bought AS (
    SELECT DISTINCT customer_id, lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category
    FROM purchases JOIN products USING (product_id) WHERE regexp_matches(category, '\S')
), single AS (
    SELECT category, COUNT(*) AS n FROM bought GROUP BY category
), pairs AS (
    SELECT a.category AS category_a, b.category AS category_b, COUNT(*) AS n_customers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.category < b.category GROUP BY ALL
)
SELECT category_a, category_b, n_customers, a.n AS customers_a, b.n AS customers_b
FROM pairs JOIN single a ON a.category = category_a JOIN single b ON b.category = category_b
