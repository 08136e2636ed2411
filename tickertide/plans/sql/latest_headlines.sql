-- uses: clean_headlines
SELECT news_id,
       row_number() OVER (ORDER BY published_at DESC NULLS LAST, news_id) AS recency_rank,
       published_at,
       title
FROM clean_headlines
QUALIFY recency_rank <= 15000000
