-- Orders on more than one row, with their distinct versions and arrival span.
WITH counts AS (
    SELECT order_id, COUNT(*) AS n_rows, min(received_at) AS first_received_at, max(received_at) AS last_received_at
    FROM purchases GROUP BY order_id HAVING COUNT(*) > 1
), versions AS (
    SELECT order_id, COUNT(*) AS n_versions FROM (SELECT DISTINCT * FROM purchases) AS d GROUP BY order_id
)
SELECT counts.order_id, n_rows, n_versions, first_received_at, last_received_at
FROM counts JOIN versions USING (order_id)
