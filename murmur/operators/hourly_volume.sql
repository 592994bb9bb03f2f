-- Per UTC hour: rows, rows without channel, distinct channels, mean score.
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour, count(*) AS messages,
       count(*) FILTER (WHERE channel IS NULL) AS unparsed, count(DISTINCT channel) AS channels,
       avg(CAST(sentiment_score AS DOUBLE)) AS avg_score
FROM (${scored_rows}) GROUP BY 1
