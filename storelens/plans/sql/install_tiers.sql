-- Download tier from the install count.
SELECT *, CASE WHEN CASE WHEN regexp_full_match(trim(installs), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(installs) AS DOUBLE) END < 50000 THEN 'Low'
                WHEN CASE WHEN regexp_full_match(trim(installs), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(installs) AS DOUBLE) END < 1000000 THEN 'Medium'
                WHEN CASE WHEN regexp_full_match(trim(installs), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(installs) AS DOUBLE) END < 50000000 THEN 'High'
                ELSE 'Very high' END AS download_tier FROM store_apps
