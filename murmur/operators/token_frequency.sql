-- Per lower-cased token: uses, rows containing it, distinct channels.
WITH t AS (${tokens_of_messages})
SELECT token, count(*) AS occurrences, count(DISTINCT rid) AS messages, count(DISTINCT channel) AS channels
FROM t GROUP BY token
