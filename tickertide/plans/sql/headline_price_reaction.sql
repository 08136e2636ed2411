-- uses: scored_news, bar_returns
SELECT symbol,
       CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative'
            ELSE 'neutral' END AS tone,
       count(*) AS headline_count,
       count(DISTINCT trade_date) AS trading_days,
       avg(daily_return) AS mean_return
FROM scored_news ASOF JOIN bar_returns ON stock_symbol = symbol AND news_date < trade_date
WHERE trade_date - news_date <= 7
GROUP BY ALL
