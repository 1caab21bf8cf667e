-- Pairs of shoppers whose names share at least 0.7 of their runs of three characters.
WITH known AS (
    SELECT customer_id, name, regexp_replace(trim(regexp_replace(lower(name), '[\s\p{Z}]+', ' ', 'g')), '^ | $', '', 'g') AS plain FROM shoppers
), parts AS (
    SELECT *, list_distinct(list_transform(range(1, length(plain) + 1), lambda i: substr(' ' || plain || ' ', i, 3))) AS p FROM known WHERE plain <> ''
), pairs AS (
    SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, a.name AS name_a, b.name AS name_b,
           len(list_intersect(a.p, b.p)) AS shared, len(a.p) + len(b.p) AS total
    FROM parts a JOIN parts b ON a.customer_id < b.customer_id AND abs(len(a.p) - len(b.p)) <= 0.3 * greatest(len(a.p), len(b.p))
)
SELECT customer_a, customer_b, name_a, name_b, shared / (total - shared) AS similarity FROM pairs WHERE shared / (total - shared) >= 0.7
