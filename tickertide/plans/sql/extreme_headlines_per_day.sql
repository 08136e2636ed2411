-- uses: scored_news
SELECT news_date,
       CASE WHEN score > 0 THEN 'positive' ELSE 'negative' END AS tone,
       (row_number() OVER (PARTITION BY news_date, score > 0
                           ORDER BY abs(score) DESC, news_id))::INTEGER AS place,
       news_id, title, score
FROM scored_news
WHERE score <> 0
QUALIFY place <= 3
