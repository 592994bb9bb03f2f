-- Per channel and UTC day: rows, distinct texts, missing and empty messages, characters.
SELECT channel,
       CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       count(*) AS messages,
       count(DISTINCT message) AS distinct_messages,
       count(*) FILTER (WHERE message IS NULL) AS missing,
       count(*) FILTER (WHERE message = '') AS empty,
       CAST(coalesce(sum(length(message)), 0) AS BIGINT) AS chars
FROM raw_messages
WHERE channel IS NOT NULL
GROUP BY 1, 2
