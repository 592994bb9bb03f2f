-- Per mentioned user: mentions, rows with a mention, distinct channels, first mention.
WITH t AS (${tokens_of_messages}),
     m AS (SELECT rid, channel, "timestamp", lower(regexp_extract(piece, '^@([\p{L}\p{Nd}_]+)', 1)) AS "user" FROM t)
SELECT "user", count(*) AS mentions, count(DISTINCT rid) AS messages, count(DISTINCT channel) AS channels,
       min("timestamp") AS first_seen
FROM m WHERE "user" <> '' GROUP BY 1
