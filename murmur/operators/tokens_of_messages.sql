-- Shared token rule: one row per (row id, channel, timestamp, token) of non-null messages.
WITH rows_ AS (SELECT row_number() OVER () AS rid, channel, "timestamp", message FROM raw_messages WHERE message IS NOT NULL),
     pieces AS (SELECT rid, channel, "timestamp",
                       unnest(regexp_split_to_array(message, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS piece
                FROM rows_),
     stripped AS (SELECT rid, channel, "timestamp", piece, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS s
                  FROM pieces WHERE piece <> '')
SELECT rid, channel, "timestamp", piece, lower(CASE WHEN length(s) <= 2 THEN piece ELSE s END) AS token FROM stripped
