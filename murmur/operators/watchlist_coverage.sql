-- Every normalised watchlist entry with its rows and activity span.
WITH w AS (SELECT lower(trim(channel)) AS channel, count(*) AS entries FROM channel_watchlist
           WHERE lower(trim(channel)) <> '' GROUP BY 1),
     r AS (SELECT channel, count(*) AS messages, min("timestamp") AS first_seen, max("timestamp") AS last_seen
           FROM raw_messages GROUP BY 1)
SELECT w.channel, w.entries, coalesce(r.messages, 0) AS messages, r.first_seen, r.last_seen,
       coalesce(r.messages, 0) = 0 AS silent
FROM w LEFT JOIN r ON r.channel = w.channel
