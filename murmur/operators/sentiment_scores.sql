-- Shared scoring rule: one row per distinct non-null raw message with its score.
WITH msgs AS (SELECT DISTINCT message FROM ${messages} WHERE message IS NOT NULL),
     split AS (SELECT message, list_filter(regexp_split_to_array(message, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda x: x <> '') AS pieces FROM msgs),
     pieces AS (SELECT message, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS pos FROM split),
     stripped AS (SELECT message, pos, piece, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS s FROM pieces),
     toks AS (SELECT message, pos, CASE WHEN length(s) <= 2 THEN piece ELSE s END AS tok FROM stripped),
     lex AS (SELECT lower(token) AS token, avg(valence) AS valence FROM sentiment_lexicon GROUP BY 1),
     mods AS (SELECT lower(token) AS token, max(lower(trim(role))) AS role FROM sentiment_modifiers
              WHERE lower(trim(role)) IN ('booster', 'dampener', 'negator', 'contrast') GROUP BY 1),
     j AS (SELECT t.message, t.pos, (t.tok = upper(t.tok) AND t.tok <> lower(t.tok)) AS caps, lex.valence, mods.role
           FROM toks t LEFT JOIN lex ON lex.token = lower(t.tok) LEFT JOIN mods ON mods.token = lower(t.tok)),
     ctx AS (SELECT *,
                    max(CASE WHEN NOT caps THEN 1 ELSE 0 END) OVER (PARTITION BY message) AS mixed,
                    min(CASE WHEN role = 'contrast' THEN pos END) OVER (PARTITION BY message) AS contrast_at,
                    lag(role, 1) OVER (PARTITION BY message ORDER BY pos) AS r1,
                    lag(role, 2) OVER (PARTITION BY message ORDER BY pos) AS r2,
                    lag(role, 3) OVER (PARTITION BY message ORDER BY pos) AS r3
             FROM j),
     v0 AS (SELECT *, valence + CASE WHEN caps AND mixed = 1 THEN sign(valence) * 0.733 ELSE 0 END AS v FROM ctx),
     v1 AS (SELECT * REPLACE (CASE WHEN r1 = 'negator' THEN v * -0.74
                                   ELSE v + sign(v) * CASE r1 WHEN 'booster' THEN 0.293 WHEN 'dampener' THEN -0.293 ELSE 0 END END AS v) FROM v0),
     v2 AS (SELECT * REPLACE (CASE WHEN r2 = 'negator' THEN v * -0.74
                                   ELSE v + sign(v) * CASE r2 WHEN 'booster' THEN 0.293 * 0.95 WHEN 'dampener' THEN -0.293 * 0.95 ELSE 0 END END AS v) FROM v1),
     v3 AS (SELECT * REPLACE (CASE WHEN r3 = 'negator' THEN v * -0.74
                                   ELSE v + sign(v) * CASE r3 WHEN 'booster' THEN 0.293 * 0.9 WHEN 'dampener' THEN -0.293 * 0.9 ELSE 0 END END AS v) FROM v2),
     summed AS (SELECT message,
                       round(sum(v * CASE WHEN contrast_at IS NULL THEN 1.0 WHEN pos < contrast_at THEN 0.5
                                          WHEN pos > contrast_at THEN 1.5 ELSE 1.0 END), 9) AS s0,
                       count(valence) AS found
                FROM v3 GROUP BY 1),
     emph AS (SELECT message, s0, found,
                     least(length(message) - length(replace(message, '!', '')), 4) * 0.292
                     + CASE WHEN length(message) - length(replace(message, '?', '')) > 3 THEN 0.96
                            WHEN length(message) - length(replace(message, '?', '')) >= 2
                            THEN (length(message) - length(replace(message, '?', ''))) * 0.18 ELSE 0 END AS e
              FROM summed),
     scored AS (SELECT message, CASE WHEN found = 0 THEN 0.0
                                     ELSE round((s0 + sign(s0) * e) / sqrt((s0 + sign(s0) * e) * (s0 + sign(s0) * e) + 15), 4) END AS score
                FROM emph)
SELECT msgs.message, CAST(coalesce(scored.score, 0.0) AS FLOAT) AS sentiment_score
FROM msgs LEFT JOIN scored USING (message)
