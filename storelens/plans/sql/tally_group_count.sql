-- Number of distinct (state, color) groups.
SELECT COUNT(*) AS n_rows FROM (SELECT DISTINCT state, color FROM candy_tallies) AS g
