-- Visits of each user: runs of events at most 30 minutes apart.
WITH known AS (
    SELECT user_id, ts, event_id,
           coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS starts
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (
    SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit
    FROM known
)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(DISTINCT event_id) AS events
FROM numbered GROUP BY user_id, visit
