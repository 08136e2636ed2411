-- uses: bar_returns
SELECT symbol, lag_days, count(sentiment) AS pair_count,
       CASE WHEN pair_count >= 3 AND count(DISTINCT sentiment) > 1
             AND count(DISTINCT daily_return) FILTER (sentiment IS NOT NULL) > 1
            THEN corr(daily_return, sentiment) END AS correlation
FROM (SELECT *, unnest(range(6))::INTEGER AS lag_days FROM bar_returns)
LEFT JOIN market_sentiment ON sentiment_date = trade_date - lag_days
GROUP BY symbol, lag_days
