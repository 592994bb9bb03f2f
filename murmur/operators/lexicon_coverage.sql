-- Per channel: rows, tokens, lexicon and modifier tokens, rows with a lexicon token, coverage.
WITH rows_ AS (SELECT row_number() OVER () AS rid, channel, message FROM raw_messages WHERE channel IS NOT NULL AND message IS NOT NULL),
     pieces AS (SELECT rid, channel,
                       unnest(regexp_split_to_array(message, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS piece
                FROM rows_),
     stripped AS (SELECT rid, channel, piece, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS s FROM pieces WHERE piece <> ''),
     t AS (SELECT rid, channel, lower(CASE WHEN length(s) <= 2 THEN piece ELSE s END) AS token FROM stripped),
     k AS (SELECT t.rid, t.channel,
                  t.token IN (SELECT lower(token) FROM sentiment_lexicon) AS lx,
                  t.token IN (SELECT lower(token) FROM sentiment_modifiers) AS md FROM t),
     per_row AS (SELECT r.rid, r.channel, count(k.rid) AS toks, count(*) FILTER (WHERE k.lx) AS lx, count(*) FILTER (WHERE k.md) AS md
                 FROM rows_ r LEFT JOIN k USING (rid) GROUP BY 1, 2)
SELECT channel, count(*) AS messages, CAST(sum(toks) AS BIGINT) AS tokens, CAST(sum(lx) AS BIGINT) AS lexicon_tokens,
       CAST(sum(md) AS BIGINT) AS modifier_tokens, count(*) FILTER (WHERE lx > 0) AS scored_messages,
       CASE WHEN sum(toks) > 0 THEN sum(lx) / sum(toks) END AS coverage
FROM per_row GROUP BY 1
