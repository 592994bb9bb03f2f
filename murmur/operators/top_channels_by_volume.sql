-- The 20 channels with most rows, ties by name, with share of rows that have a channel.
SELECT CAST(row_number() OVER (ORDER BY messages DESC, channel) AS INTEGER) AS rank, channel, messages,
       messages / (SELECT count(*) FROM raw_messages WHERE channel IS NOT NULL) AS share
FROM (SELECT channel, count(*) AS messages FROM raw_messages WHERE channel IS NOT NULL GROUP BY 1)
ORDER BY messages DESC, channel
LIMIT 20
