-- uses: scored_news
SELECT stock_symbol, news_date,
       count(*) AS headline_count,
       count(*) FILTER (score > 0) AS positive_count,
       count(*) FILTER (score < 0) AS negative_count,
       avg(score) AS sentiment,
       stddev_samp(score) AS sentiment_std
FROM scored_news
WHERE stock_symbol IS NOT NULL
GROUP BY ALL
