WITH chatters AS (SELECT DISTINCT channel.name AS channel, author.name AS chatter FROM chat_events WHERE channel.name IS NOT NULL AND author.name IS NOT NULL),
sizes AS (SELECT channel, count(*) AS n FROM chatters GROUP BY channel HAVING count(*) >= 10),
members AS (SELECT channel, chatter, n FROM chatters JOIN sizes USING (channel)),
pairs AS (
  SELECT a.channel AS channel, b.channel AS neighbour, a.n AS chatters, count(*) AS shared, count(*) / (a.n + b.n - count(*)) AS overlap
  FROM members a JOIN members b ON a.chatter = b.chatter AND a.channel <> b.channel GROUP BY a.channel, b.channel, a.n, b.n
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY overlap DESC, shared DESC, neighbour) AS rank FROM pairs)
SELECT channel, neighbour, CAST(rank AS INTEGER) AS rank, chatters, shared, overlap FROM ranked WHERE rank <= 10
