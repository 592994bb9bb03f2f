-- Per UTC hour: rows with a channel and the exact number of distinct channels.
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour, count(*) AS messages, count(DISTINCT channel) AS est_channels
FROM raw_messages WHERE channel IS NOT NULL GROUP BY 1
