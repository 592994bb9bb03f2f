-- Majority label of each rated message and its vote share.
WITH v AS (SELECT channel, message,
                  CASE WHEN lower(trim(label)) IN ('positive', 'neutral', 'negative') THEN lower(trim(label)) END AS lab
           FROM rated_messages),
     c AS (SELECT channel, message, count(*) AS ratings, count(lab) AS votes,
                  count(*) FILTER (WHERE lab = 'positive') AS p, count(*) FILTER (WHERE lab = 'neutral') AS u,
                  count(*) FILTER (WHERE lab = 'negative') AS n
           FROM v GROUP BY 1, 2),
     m AS (SELECT *, CASE WHEN p > u AND p > n THEN 'positive' WHEN u > p AND u > n THEN 'neutral'
                          WHEN n > p AND n > u THEN 'negative' END AS majority FROM c)
SELECT channel, message, ratings, votes, majority,
       CASE WHEN majority IS NOT NULL THEN greatest(p, u, n) / votes END AS agreement
FROM m
