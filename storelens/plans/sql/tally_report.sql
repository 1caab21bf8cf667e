-- The tally job's totals per exact (state, color), largest first.
SELECT state, color, CAST(SUM(cnt) AS BIGINT) AS total
FROM candy_tallies GROUP BY state, color ORDER BY total DESC NULLS LAST, state, color
