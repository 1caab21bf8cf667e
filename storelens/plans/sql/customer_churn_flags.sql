-- Dated buyers with their last order, mean gap and whether they are overdue (3 x mean gap) on 2025-12-31.
WITH c AS (
    SELECT customer_id, COUNT(d) AS k, min(d) AS first_d, max(d) AS last_order_date
    FROM (SELECT customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS d FROM (
    SELECT * FROM purchases
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, order_date DESC NULLS LAST, customer_id DESC) = 1
) AS latest) AS x GROUP BY customer_id
), g AS (
    SELECT customer_id, last_order_date,
           CASE WHEN k >= 2 THEN CAST(CAST(CASE WHEN abs(CAST(CAST((last_order_date - first_d) / (k - 1) AS VARCHAR) AS DECIMAL(38, 18))) % 0.02 = 0.005 THEN CAST(CAST((last_order_date - first_d) / (k - 1) AS VARCHAR) AS DECIMAL(38, 18)) - sign(CAST(CAST((last_order_date - first_d) / (k - 1) AS VARCHAR) AS DECIMAL(38, 18))) * 0.005 ELSE round(CAST(CAST((last_order_date - first_d) / (k - 1) AS VARCHAR) AS DECIMAL(38, 18)), 2) END AS DECIMAL(18, 2)) AS DOUBLE) END AS mean_gap_days,
           CAST(DATE '2025-12-31' - last_order_date AS INTEGER) AS days_since_last
    FROM c WHERE k >= 1
)
SELECT *, days_since_last > 3.0 * mean_gap_days AS at_risk FROM g
