-- uses: daily_sentiment, technical_indicators
WITH days AS (
    SELECT coalesce(sentiment_date, news_date) AS sentiment_date,
           outside.sentiment AS outside_sentiment,
           news.sentiment AS news_sentiment
    FROM market_sentiment AS outside FULL JOIN daily_sentiment AS news ON sentiment_date = news_date
)
SELECT *, coalesce(outside_sentiment, news_sentiment) AS sentiment,
       CASE WHEN outside_sentiment IS NULL THEN 'news' ELSE 'outside' END AS source,
       (SELECT count(*) FROM technical_indicators WHERE trade_date = sentiment_date) AS feature_rows
FROM days
WHERE sentiment_date BETWEEN DATE '2010-01-01' AND DATE '2024-01-09'
