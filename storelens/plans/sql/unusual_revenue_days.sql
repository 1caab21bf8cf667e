-- Days on which a category's revenue is far from that of the same weekday in the eight weeks before.
WITH priced AS (
    SELECT *, CAST(CASE WHEN abs(v) % 0.02 = 0.005 THEN v - sign(v) * 0.005 ELSE round(v, 2) END AS DECIMAL(18, 2)) AS total,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS day
    FROM (SELECT *, CAST(CAST(quantity * unit_price * coalesce(discount, 1.0) AS VARCHAR) AS DECIMAL(38, 18)) AS v FROM purchases) AS raw
), latest AS (
    SELECT * FROM (SELECT * FROM priced QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1)
    WHERE day <= DATE '2025-12-31'
), daily AS (
    SELECT lower(trim(category)) AS category, day, COUNT(*) AS n, SUM(total) AS paid
    FROM latest JOIN products USING (product_id) WHERE trim(category) <> '' GROUP BY ALL
), calendar AS (
    SELECT category, CAST(unnest(generate_series(MIN(day), DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day FROM daily GROUP BY category
), filled AS (
    SELECT category, day, coalesce(n, 0) AS n_orders, CAST(coalesce(paid, 0) AS DOUBLE) AS revenue FROM calendar LEFT JOIN daily USING (category, day)
), past AS (
    SELECT *, list(revenue) OVER (PARTITION BY category, dayofweek(day) ORDER BY day ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS past FROM filled
), usual AS (
    SELECT *, (list_sort(past)[4] + list_sort(past)[5]) / 2 AS usual_revenue FROM past WHERE len(past) = 8
), distances AS (
    SELECT *, list_sort([abs(ln(1 + x) - ln(1 + usual_revenue)) for x in past]) AS away FROM usual
)
SELECT category, day, n_orders, revenue, usual_revenue, (away[4] + away[5]) / 2 AS spread
FROM distances
WHERE usual_revenue > 0 AND abs(ln(1 + revenue) - ln(1 + usual_revenue)) > 5 * (away[4] + away[5]) / 2 AND abs(revenue - usual_revenue) >= 0.5 * usual_revenue
