-- Purchase rows per customer.
SELECT customer_id, COUNT(*) AS n_orders FROM purchases GROUP BY customer_id
