-- The 100 most used tokens unknown to the lexicon and modifiers, with a letter, not '@' or '!' led.
WITH t AS (${tokens_of_messages}),
     c AS (SELECT token, count(*) AS occurrences, count(DISTINCT rid) AS messages, count(DISTINCT channel) AS channels
           FROM t
           WHERE regexp_matches(token, '\p{L}') AND NOT starts_with(token, '@') AND NOT starts_with(token, '!')
             AND token NOT IN (SELECT lower(token) FROM sentiment_lexicon UNION SELECT lower(token) FROM sentiment_modifiers)
           GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, token) AS INTEGER) AS rank, token, occurrences, messages, channels
FROM c ORDER BY occurrences DESC, token LIMIT 100
