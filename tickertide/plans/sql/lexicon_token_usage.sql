-- uses: headline_words
SELECT token, valence,
       count(news_id) AS occurrences,
       count(DISTINCT news_id) AS headline_count,
       valence * count(news_id) + 0 AS valence_mass
FROM sentiment_lexicon LEFT JOIN headline_words USING (token)
GROUP BY token, valence
