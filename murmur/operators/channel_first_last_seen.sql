-- Per channel: first and last time, distinct UTC hours and days, rows.
SELECT channel, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(DISTINCT time_bucket(INTERVAL 1 HOUR, "timestamp")) AS active_hours,
       count(DISTINCT CAST(timezone('UTC', "timestamp") AS DATE)) AS active_days,
       count(*) AS messages
FROM raw_messages WHERE channel IS NOT NULL GROUP BY 1
