-- Totals after tidying state and colour spelling.
SELECT upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state,
       upper(substr(regexp_replace(color, '^\s+', ''), 1, 1)) || lower(substr(regexp_replace(color, '^\s+|\s+$', '', 'g'), 2)) AS color,
       CAST(SUM(cnt) AS BIGINT) AS total
FROM candy_tallies GROUP BY 1, 2
