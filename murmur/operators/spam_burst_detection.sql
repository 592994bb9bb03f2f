-- Minutes where a channel's rows reach 10x its mean per active minute and at least 30.
WITH r AS (SELECT channel, time_bucket(INTERVAL 1 MINUTE, "timestamp") AS minute, message
           FROM raw_messages WHERE channel IS NOT NULL),
     pm AS (SELECT channel, minute, count(*) AS messages FROM r GROUP BY 1, 2),
     base AS (SELECT channel, sum(messages) / count(*) AS base FROM pm GROUP BY 1),
     b AS (SELECT pm.*, base.base FROM pm JOIN base USING (channel)
           WHERE pm.messages >= 10 * base.base AND pm.messages >= 30),
     t AS (SELECT channel, minute, message, count(*) AS n FROM r WHERE message IS NOT NULL GROUP BY 1, 2, 3),
     top AS (SELECT channel, minute, arg_min(message, (-n, message)) AS top_message FROM t GROUP BY 1, 2)
SELECT b.channel, b.minute, b.messages, b.base, top.top_message
FROM b LEFT JOIN top USING (channel, minute)
