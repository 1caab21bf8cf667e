-- Purchase rows naming an unknown product or an unknown customer.
SELECT * FROM (
    SELECT p.order_id, p.customer_id, p.product_id, p.received_at,
           NOT EXISTS (SELECT 1 FROM products pr WHERE pr.product_id = p.product_id) AS unknown_product,
           NOT EXISTS (SELECT 1 FROM shoppers s WHERE TRY_CAST(trim(s.customer_id) AS BIGINT) = p.customer_id) AS unknown_customer
    FROM purchases p
) AS x WHERE unknown_product OR unknown_customer
