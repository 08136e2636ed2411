-- uses: technical_indicators
SELECT symbol, count(*) AS rows_before, count(sentiment_date) AS rows_after,
       rows_before - rows_after AS rows_lost,
       min(trade_date) FILTER (sentiment_date IS NULL) AS first_lost_date,
       max(trade_date) FILTER (sentiment_date IS NULL) AS last_lost_date
FROM technical_indicators LEFT JOIN market_sentiment ON sentiment_date = trade_date
GROUP BY symbol
