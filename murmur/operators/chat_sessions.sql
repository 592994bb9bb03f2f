-- Sessions of each channel's rows separated by gaps of more than 30 minutes.
WITH r AS (SELECT channel, "timestamp" AS ts,
                  lag("timestamp") OVER (PARTITION BY channel ORDER BY "timestamp") AS prev
           FROM raw_messages WHERE channel IS NOT NULL),
     s AS (SELECT channel, ts, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY channel ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM r)
SELECT channel, min(ts) AS session_start, max(ts) AS session_end, count(*) AS messages
FROM s GROUP BY channel, sid
