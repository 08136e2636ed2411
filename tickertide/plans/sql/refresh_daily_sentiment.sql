-- uses: scored_news
SELECT news_date, count(*) AS headline_count, avg(score) AS sentiment,
       max(received_at) AS last_received_at
FROM scored_news
GROUP BY news_date
