WITH steps AS (
  SELECT author.name AS chatter, channel.name AS target, sent_at, lag(channel.name) OVER next AS source, lag(sent_at) OVER next AS before
  FROM chat_events WHERE channel.name IS NOT NULL AND author.name IS NOT NULL
  WINDOW next AS (PARTITION BY author.name ORDER BY sent_at, message_id)
),
moves AS (SELECT source, target, count(*) AS moves, count(DISTINCT chatter) AS chatters FROM steps WHERE source <> target AND sent_at <= before + INTERVAL 30 MINUTE GROUP BY source, target)
SELECT source, target, moves, chatters, moves / sum(moves) OVER (PARTITION BY source) AS share FROM moves
