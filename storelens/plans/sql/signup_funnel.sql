-- Sign-ups per date that go on to view, click and buy, in this order, within 72 hours.
WITH a AS (
    SELECT DISTINCT user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type = 'signup'
), b AS (
    SELECT a.*, (SELECT min(e.ts) FROM events e WHERE e.user_id = a.user_id AND e.event_type = 'view' AND e.ts > a.ts) AS t2 FROM a
), c AS (
    SELECT b.*, (SELECT min(e.ts) FROM events e WHERE e.user_id = b.user_id AND e.event_type = 'click' AND e.ts > b.t2) AS t3 FROM b
), d AS (
    SELECT c.*, (SELECT min(e.ts) FROM events e WHERE e.user_id = c.user_id AND e.event_type = 'purchase' AND e.ts > c.t3) AS t4 FROM c
), reached AS (
    SELECT ts::DATE AS attempt_date, ts, [ts, t2, t3, t4] AS times FROM d
)
SELECT attempt_date, step::INT AS step, ['signup', 'view', 'click', 'purchase'][step] AS event_type,
       COUNT(*) FILTER (times[step] <= ts + INTERVAL 72 HOUR) AS n_attempts
FROM reached, range(1, 5) AS s(step) GROUP BY ALL
