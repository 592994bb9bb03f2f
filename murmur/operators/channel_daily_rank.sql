-- Per UTC day, channels ranked by rows (1 + channels with more rows), rank <= 10.
SELECT day, channel, messages, CAST(rnk AS INTEGER) AS rank
FROM (SELECT day, channel, messages, rank() OVER (PARTITION BY day ORDER BY messages DESC) AS rnk
      FROM (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, channel, count(*) AS messages
            FROM raw_messages WHERE channel IS NOT NULL GROUP BY 1, 2))
WHERE rnk <= 10
