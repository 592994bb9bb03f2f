-- Problems found in the lexicon and modifier lists.
WITH lex AS (SELECT token, valence, ratings, count(*) OVER (PARTITION BY lower(token)) AS dup FROM sentiment_lexicon),
     mods AS (SELECT token, role, count(*) OVER (PARTITION BY lower(token)) AS dup FROM sentiment_modifiers),
     both_ AS (SELECT lower(token) AS low FROM sentiment_lexicon INTERSECT SELECT lower(token) FROM sentiment_modifiers),
     found AS (
       SELECT 'sentiment_lexicon' AS source, token, 'not_lower' AS problem FROM lex WHERE token <> lower(token)
       UNION ALL SELECT 'sentiment_lexicon', token, 'blank' FROM lex
         WHERE token IS NULL OR token = '' OR regexp_matches(token, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
       UNION ALL SELECT 'sentiment_lexicon', token, 'duplicate' FROM lex WHERE dup > 1
       UNION ALL SELECT 'sentiment_lexicon', token, 'out_of_range' FROM lex WHERE valence < -4 OR valence > 4
       UNION ALL SELECT 'sentiment_lexicon', token, 'mean_mismatch' FROM lex WHERE abs(valence - list_avg(ratings)) > 0.06
       UNION ALL SELECT 'sentiment_lexicon', token, 'overlap' FROM lex WHERE lower(token) IN (SELECT low FROM both_)
       UNION ALL SELECT 'sentiment_modifiers', token, 'not_lower' FROM mods WHERE token <> lower(token)
       UNION ALL SELECT 'sentiment_modifiers', token, 'blank' FROM mods
         WHERE token IS NULL OR token = '' OR regexp_matches(token, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
       UNION ALL SELECT 'sentiment_modifiers', token, 'duplicate' FROM mods WHERE dup > 1
       UNION ALL SELECT 'sentiment_modifiers', token, 'bad_role' FROM mods
         WHERE role IS NULL OR role NOT IN ('booster', 'dampener', 'negator', 'contrast')
       UNION ALL SELECT 'sentiment_modifiers', token, 'overlap' FROM mods WHERE lower(token) IN (SELECT low FROM both_))
SELECT DISTINCT source, token, problem FROM found
