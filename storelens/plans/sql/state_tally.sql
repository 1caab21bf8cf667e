-- Totals per colour for the state 'CA'.
SELECT state, color, CAST(SUM(cnt) AS BIGINT) AS total
FROM candy_tallies WHERE state = 'CA' GROUP BY state, color ORDER BY total DESC NULLS LAST, color
