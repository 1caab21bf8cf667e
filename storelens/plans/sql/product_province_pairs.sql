-- One (product, province) pair per purchase row of a known customer.
SELECT CAST(p.product_id AS INTEGER) AS product_id, upper(s.province) AS province
FROM purchases p JOIN shoppers s ON TRY_CAST(trim(s.customer_id) AS BIGINT) = p.customer_id
