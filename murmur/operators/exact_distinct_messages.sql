-- Per channel and UTC day: rows and the exact number of distinct texts.
SELECT channel, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS messages, count(DISTINCT message) AS est_distinct
FROM raw_messages WHERE channel IS NOT NULL AND message IS NOT NULL GROUP BY 1, 2
