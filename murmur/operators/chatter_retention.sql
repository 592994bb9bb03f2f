WITH weeks AS (SELECT DISTINCT channel.name AS channel, author.name AS chatter, CAST(date_trunc('week', sent_at) AS DATE) AS week FROM chat_events WHERE channel.name IS NOT NULL AND author.name IS NOT NULL),
seen AS (SELECT *, min(week) OVER (PARTITION BY channel, chatter) AS first_week FROM weeks),
counts AS (SELECT channel, first_week, CAST((week - first_week) / 7 AS INTEGER) AS weeks_later, count(*) AS chatters FROM seen GROUP BY ALL)
SELECT c.channel, c.first_week, c.weeks_later, n.chatters AS newcomers, c.chatters, c.chatters / n.chatters AS share
FROM counts c JOIN counts n ON c.channel = n.channel AND c.first_week = n.first_week AND n.weeks_later = 0
