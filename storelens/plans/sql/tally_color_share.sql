-- Each colour's share of its state's total.
WITH t AS (SELECT state, color, SUM(cnt) AS total FROM candy_tallies GROUP BY state, color),
s AS (SELECT *, SUM(total) OVER (PARTITION BY state) AS state_total FROM t)
SELECT state, color, CAST(total AS BIGINT) AS total, CAST(state_total AS BIGINT) AS state_total,
       CASE WHEN total IS NOT NULL AND state_total <> 0 THEN CAST(total AS DOUBLE) / CAST(state_total AS DOUBLE) END AS share
FROM s
