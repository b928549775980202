-- Users who view, click and purchase in this order within 24 hours.
WITH known AS (
    SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), one AS (
    SELECT * FROM known WHERE event_type = 'view'
), two AS (
    SELECT DISTINCT a.user_id, a.ts AS start, b.ts
    FROM one a JOIN known b ON a.user_id = b.user_id AND b.event_type = 'click'
     AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 24 HOUR
), three AS (
    SELECT DISTINCT a.user_id
    FROM two a JOIN known b ON a.user_id = b.user_id AND b.event_type = 'purchase'
     AND b.ts > a.ts AND b.ts <= a.start + INTERVAL 24 HOUR
), reached AS (
    SELECT (SELECT count(DISTINCT user_id) FROM one) AS a, (SELECT count(DISTINCT user_id) FROM two) AS b,
           (SELECT count(*) FROM three) AS c
)
SELECT 1 AS step, 'view' AS event_type, a AS users, a - b AS stopped FROM reached
UNION ALL SELECT 2, 'click', b, b - c FROM reached
UNION ALL SELECT 3, 'purchase', c, c FROM reached
