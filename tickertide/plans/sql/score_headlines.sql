-- uses: clean_headlines, headline_words
WITH context AS (
    SELECT news_id, place, valence,
           is_upper AND NOT bool_and(is_upper) OVER title AS stressed,
           min(place) FILTER (token = 'but') OVER title AS but_place,
           [lag(kind, 1) OVER in_order, lag(kind, 2) OVER in_order, lag(kind, 3) OVER in_order]
               AS kinds
    FROM headline_words
    LEFT JOIN sentiment_lexicon USING (token)
    LEFT JOIN sentiment_modifiers USING (token)
    WINDOW title AS (PARTITION BY news_id), in_order AS (PARTITION BY news_id ORDER BY place)
), valued AS (
    SELECT news_id,
           valence + CASE WHEN stressed THEN sign(valence) * 0.733e0 ELSE 0 END AS v0,
           CASE kinds[1] WHEN 'booster' THEN v0 + sign(v0) * 0.293e0
                         WHEN 'dampener' THEN v0 - sign(v0) * 0.293e0
                         WHEN 'negator' THEN v0 * -0.74e0 ELSE v0 END AS v1,
           CASE kinds[2] WHEN 'booster' THEN v1 + sign(v1) * 0.293e0 * 0.95e0
                         WHEN 'dampener' THEN v1 - sign(v1) * 0.293e0 * 0.95e0
                         WHEN 'negator' THEN v1 * -0.74e0 ELSE v1 END AS v2,
           CASE kinds[3] WHEN 'booster' THEN v2 + sign(v2) * 0.293e0 * 0.9e0
                         WHEN 'dampener' THEN v2 - sign(v2) * 0.293e0 * 0.9e0
                         WHEN 'negator' THEN v2 * -0.74e0 ELSE v2 END AS v3,
           CASE WHEN place < but_place THEN 0.5e0 WHEN place > but_place THEN 1.5e0 ELSE 1 END
               AS contrast
    FROM context
), totals AS (
    SELECT news_id, sum(v3 * contrast) AS total FROM valued GROUP BY news_id
), moved AS (
    SELECT news_id, total,
           length(title) - length(replace(title, '!', '')) AS exclamations,
           length(title) - length(replace(title, '?', '')) AS questions,
           total + sign(total) * (0.292e0 * least(exclamations, 4)
               + CASE WHEN questions > 3 THEN 0.96e0
                      WHEN questions > 1 THEN 0.18e0 * questions ELSE 0 END) AS s
    FROM clean_headlines LEFT JOIN totals USING (news_id)
)
SELECT news_id,
       CASE WHEN abs(total) > 1e-9 THEN round(s / sqrt(s * s + 15), 4) ELSE 0 END AS score
FROM moved
