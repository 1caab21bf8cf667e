-- Number of purchase rows of known customers.
SELECT COUNT(*) AS n_rows
FROM purchases p JOIN shoppers s ON TRY_CAST(trim(s.customer_id) AS BIGINT) = p.customer_id
