-- Units sold per product within its category.
SELECT pr.category, p.product_id, CAST(SUM(p.quantity) AS BIGINT) AS units_sold
    FROM purchases p JOIN products pr ON p.product_id = pr.product_id
    GROUP BY pr.category, p.product_id
