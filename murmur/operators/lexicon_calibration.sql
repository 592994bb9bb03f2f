-- Per lexicon token in at least 30 majority-labelled messages: label counts and a proposed valence.
WITH maj AS (SELECT row_number() OVER () AS rid, * FROM (${rater_majority_label}) WHERE majority IS NOT NULL),
     pieces AS (SELECT rid, majority,
                       unnest(regexp_split_to_array(message, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS piece
                FROM maj),
     stripped AS (SELECT rid, majority, piece, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS s FROM pieces WHERE piece <> ''),
     t AS (SELECT DISTINCT rid, majority, lower(CASE WHEN length(s) <= 2 THEN piece ELSE s END) AS token FROM stripped),
     j AS (SELECT t.*, l.valence FROM t JOIN sentiment_lexicon l ON lower(l.token) = t.token)
SELECT token, count(*) AS messages, count(*) FILTER (WHERE majority = 'positive') AS pos,
       count(*) FILTER (WHERE majority = 'neutral') AS neu, count(*) FILTER (WHERE majority = 'negative') AS neg,
       any_value(valence) AS old_valence,
       4.0 * (count(*) FILTER (WHERE majority = 'positive') - count(*) FILTER (WHERE majority = 'negative')) / count(*) AS new_valence
FROM j GROUP BY token HAVING count(*) >= 30
