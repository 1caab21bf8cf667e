-- Orders and revenue per month: as known at the start of the next month's day 5, and now.
WITH priced AS (
    SELECT *, CAST(CAST(CASE WHEN abs(v) % 0.02 = 0.005 THEN v - sign(v) * 0.005 ELSE round(v, 2) END AS DECIMAL(18, 2)) AS DOUBLE) AS total_price,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS day
    FROM (SELECT *, CAST(CAST(quantity * unit_price * coalesce(discount, 1.0) AS VARCHAR) AS DECIMAL(38, 18)) AS v FROM purchases) AS raw
), dated AS (
    SELECT DISTINCT order_id, received_at, date_trunc('month', day) AS first_day, total_price FROM priced
), closes AS (
    SELECT DISTINCT first_day, CAST(first_day + INTERVAL 1 MONTH + INTERVAL 4 DAY AS TIMESTAMP) AS closed_at
    FROM dated WHERE first_day IS NOT NULL
), known AS (
    SELECT c.first_day AS month, d.order_id, arg_max(d.first_day, d.received_at) AS belongs, max(d.received_at) AS at
    FROM closes c JOIN dated d ON d.received_at < c.closed_at GROUP BY ALL
), at_close AS (
    SELECT k.month, COUNT(*) AS n, coalesce(SUM(CAST(d.total_price AS DECIMAL(18, 2))), 0) AS revenue
    FROM known k JOIN dated d ON d.order_id = k.order_id AND d.received_at = k.at
    WHERE d.first_day = k.month GROUP BY k.month
), now AS (
    SELECT first_day AS month, COUNT(*) AS n, coalesce(SUM(CAST(total_price AS DECIMAL(18, 2))), 0) AS revenue
    FROM (SELECT * FROM dated QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1) AS last
    WHERE first_day IS NOT NULL GROUP BY first_day
)
SELECT strftime(month, '%Y-%m') AS month, coalesce(a.n, 0) AS orders_at_close,
       CAST(coalesce(a.revenue, 0) AS DOUBLE) AS revenue_at_close, coalesce(n.n, 0) AS orders_now,
       CAST(coalesce(n.revenue, 0) AS DOUBLE) AS revenue_now
FROM at_close a FULL JOIN now n USING (month)
