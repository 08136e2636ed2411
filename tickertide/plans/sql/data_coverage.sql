-- uses: complete_bars
SELECT 'bars' AS source, symbol AS series,
       min(trade_date) AS first_date, max(trade_date) AS last_date, count(trade_date) AS row_count
FROM (SELECT DISTINCT symbol FROM daily_bars) LEFT JOIN complete_bars USING (symbol)
GROUP BY symbol
UNION ALL
SELECT 'sentiment', 'all', min(sentiment_date), max(sentiment_date), count(*)
FROM market_sentiment
UNION ALL
SELECT 'sentiment', 'period', min(sentiment_date), max(sentiment_date), count(*)
FROM market_sentiment
WHERE sentiment_date BETWEEN DATE '2010-01-01' AND DATE '2024-01-09'
