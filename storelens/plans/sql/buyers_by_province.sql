-- Distinct matched buyers grouped by province and customer: one row of 1 per buyer.
SELECT upper(s.province) AS province, COUNT(DISTINCT p.customer_id) AS n_customers
FROM purchases p JOIN shoppers s ON TRY_CAST(trim(s.customer_id) AS BIGINT) = p.customer_id
GROUP BY upper(s.province), p.customer_id
ORDER BY n_customers DESC
