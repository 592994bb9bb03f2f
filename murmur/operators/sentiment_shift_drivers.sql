-- The 5 lexicon tokens that moved a channel's mood most from one busy day to the next.
WITH t AS (${tokens_of_messages}),
     lx AS (SELECT lower(token) AS token, avg(valence) AS valence FROM sentiment_lexicon GROUP BY 1),
     busy AS (SELECT channel, CAST("timestamp" AS DATE) AS day, count(*) AS n FROM raw_messages
              WHERE channel IS NOT NULL AND message IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 10),
     days AS (SELECT *, lag(day) OVER w AS previous_day, lag(n) OVER w AS previous_n FROM busy WINDOW w AS (PARTITION BY channel ORDER BY day)),
     u AS (SELECT channel, CAST("timestamp" AS DATE) AS day, token, count(*) AS uses FROM t JOIN lx USING (token) GROUP BY 1, 2, 3),
     c AS (SELECT DISTINCT d.channel, d.day, u.token FROM days d JOIN u ON u.channel = d.channel AND u.day IN (d.day, d.previous_day)
           WHERE d.previous_day IS NOT NULL),
     s AS (SELECT c.channel, c.day, c.token, d.previous_day, coalesce(a.uses, 0) AS uses, coalesce(b.uses, 0) AS previous_uses,
                  round(lx.valence * coalesce(a.uses, 0) / d.n - lx.valence * coalesce(b.uses, 0) / d.previous_n, 6) AS shift
           FROM c JOIN days d USING (channel, day) JOIN lx USING (token)
           LEFT JOIN u a ON a.channel = c.channel AND a.day = c.day AND a.token = c.token
           LEFT JOIN u b ON b.channel = c.channel AND b.day = d.previous_day AND b.token = c.token),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY channel, day ORDER BY abs(shift) DESC, token) AS INTEGER) AS rank FROM s WHERE shift <> 0)
SELECT channel, day, token, rank, previous_day, shift, uses, previous_uses FROM r WHERE rank <= 5
