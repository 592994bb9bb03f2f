-- Per channel and active UTC hour: rows against the calendar hour before.
WITH h AS (SELECT channel, time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour, count(*) AS messages
           FROM raw_messages WHERE channel IS NOT NULL GROUP BY 1, 2)
SELECT a.channel, a.hour, a.messages, coalesce(b.messages, 0) AS prev_messages,
       a.messages - coalesce(b.messages, 0) AS change,
       CASE WHEN coalesce(b.messages, 0) > 0 THEN a.messages / b.messages END AS ratio
FROM h a LEFT JOIN h b ON a.channel = b.channel AND b.hour = a.hour - INTERVAL 1 HOUR
