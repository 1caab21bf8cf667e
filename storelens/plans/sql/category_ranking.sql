-- Products ranked by units within their category; ties share a rank and leave a gap.
WITH u AS (
    SELECT pr.category, p.product_id, CAST(SUM(p.quantity) AS BIGINT) AS units_sold
    FROM purchases p JOIN products pr ON p.product_id = pr.product_id
    GROUP BY pr.category, p.product_id
), ranked AS (
    SELECT category, product_id, units_sold,
           CAST(rank() OVER (PARTITION BY category ORDER BY units_sold DESC NULLS LAST) AS INTEGER) AS position
    FROM u
)
SELECT * FROM ranked ORDER BY category NULLS FIRST, position, product_id
