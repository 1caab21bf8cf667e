-- Each customer's rows in order, numbered, with the change against the previous and next total.
WITH priced AS (
    SELECT order_id, customer_id, product_id, quantity, unit_price, discount, order_date, received_at,
           CAST(CAST(CASE WHEN abs(v) % 0.02 = 0.005 THEN v - sign(v) * 0.005 ELSE round(v, 2) END
                     AS DECIMAL(18, 2)) AS DOUBLE) AS total_price
    FROM (SELECT *, CAST(CAST(quantity * unit_price * coalesce(discount, 1.0) AS VARCHAR) AS DECIMAL(38, 18)) AS v
          FROM purchases) AS raw
), seq AS (
    SELECT customer_id, order_id, order_date, total_price,
           CAST(row_number() OVER w AS INTEGER) AS order_seq,
           total_price - lag(total_price) OVER w AS dp,
           total_price - lead(total_price) OVER w AS dn
    FROM priced
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_date ASC NULLS FIRST, order_id, received_at)
)
SELECT customer_id, order_id, order_date, total_price, order_seq,
       CAST(round(CAST(CAST(dp AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS delta_prev, CAST(round(CAST(CAST(dn AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS delta_next
FROM seq ORDER BY customer_id, order_seq
