-- uses: daily_sentiment
SELECT * FROM daily_sentiment
