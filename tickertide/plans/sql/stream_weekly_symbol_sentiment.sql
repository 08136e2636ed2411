-- uses: scored_news
WITH windowed AS (
    SELECT stock_symbol, news_date - unnest(range(7))::INTEGER AS window_start, score
    FROM scored_news
    WHERE stock_symbol IS NOT NULL
      AND received_at BETWEEN published_at AND published_at + INTERVAL 168 HOUR
)
SELECT stock_symbol, window_start, count(*) AS headline_count, avg(score) AS sentiment
FROM windowed
GROUP BY ALL
