-- The customer master typed: integer id, whole-number age 0..120, upper-cased province.
SELECT TRY_CAST(trim(customer_id) AS BIGINT) AS customer_id, name,
       CASE WHEN regexp_full_match(trim(age), '[0-9]+([.]0)?')
             AND TRY_CAST(regexp_replace(trim(age), '[.]0$', '') AS INTEGER) BETWEEN 0 AND 120
            THEN TRY_CAST(regexp_replace(trim(age), '[.]0$', '') AS INTEGER) END AS age,
       upper(province) AS province
FROM shoppers
