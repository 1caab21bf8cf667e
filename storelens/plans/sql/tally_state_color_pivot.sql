-- One row per state with a total per standard colour.
SELECT state,
       CAST(SUM(cnt) FILTER (WHERE color = 'Red') AS BIGINT) AS red,
       CAST(SUM(cnt) FILTER (WHERE color = 'Blue') AS BIGINT) AS blue,
       CAST(SUM(cnt) FILTER (WHERE color = 'Green') AS BIGINT) AS green,
       CAST(SUM(cnt) FILTER (WHERE color = 'Yellow') AS BIGINT) AS yellow,
       CAST(SUM(cnt) FILTER (WHERE color = 'Orange') AS BIGINT) AS orange,
       CAST(SUM(cnt) FILTER (WHERE color = 'Brown') AS BIGINT) AS brown
FROM candy_tallies GROUP BY state
