-- Customers per first-order month, and how many were active each later month.
WITH active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', d) AS DATE) AS m
    FROM (SELECT customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS d FROM purchases) AS x WHERE d IS NOT NULL
), cohort AS (
    SELECT customer_id, min(m) AS c FROM active GROUP BY customer_id
), sizes AS (
    SELECT strftime(c, '%Y-%m') AS cohort_month, COUNT(*) AS cohort_size FROM cohort GROUP BY 1
)
SELECT strftime(cohort.c, '%Y-%m') AS cohort_month,
       CAST((year(active.m) - year(cohort.c)) * 12 + month(active.m) - month(cohort.c) AS INTEGER) AS months_since,
       COUNT(DISTINCT active.customer_id) AS active_customers, sizes.cohort_size
FROM active JOIN cohort USING (customer_id) JOIN sizes ON sizes.cohort_month = strftime(cohort.c, '%Y-%m')
GROUP BY 1, 2, sizes.cohort_size
