-- Mean numeric age per upper-cased province, half-even to 2 places.
SELECT province, CAST(CAST(CASE WHEN abs(CAST(CAST(avg(age) AS VARCHAR) AS DECIMAL(38, 18))) % 0.02 = 0.005 THEN CAST(CAST(avg(age) AS VARCHAR) AS DECIMAL(38, 18)) - sign(CAST(CAST(avg(age) AS VARCHAR) AS DECIMAL(38, 18))) * 0.005 ELSE round(CAST(CAST(avg(age) AS VARCHAR) AS DECIMAL(38, 18)), 2) END AS DECIMAL(18, 2)) AS DOUBLE) AS mean_age
FROM (SELECT upper(province) AS province, CASE WHEN regexp_full_match(trim(age), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(age) AS DOUBLE) END AS age FROM shoppers) AS a
GROUP BY province
