-- Per rater: rows, valid labels, pairs with other raters of the same message, agreeing pairs.
WITH v AS (SELECT rating_id, rater_id, channel, message,
                  CASE WHEN lower(trim(label)) IN ('positive', 'neutral', 'negative') THEN lower(trim(label)) END AS lab
           FROM rated_messages),
     pairs AS (SELECT a.rater_id, count(*) AS pairs, count(*) FILTER (WHERE a.lab = b.lab) AS agreements
               FROM v a JOIN v b ON a.channel = b.channel AND a.message = b.message AND a.rater_id <> b.rater_id
               WHERE a.lab IS NOT NULL AND b.lab IS NOT NULL GROUP BY 1),
     base AS (SELECT rater_id, count(*) AS ratings, count(lab) AS valid FROM v GROUP BY 1)
SELECT base.rater_id, ratings, valid, coalesce(pairs, 0) AS pairs, coalesce(agreements, 0) AS agreements,
       CASE WHEN coalesce(pairs, 0) > 0 THEN agreements / pairs END AS rate
FROM base LEFT JOIN pairs USING (rater_id)
