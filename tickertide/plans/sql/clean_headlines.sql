-- uses: timed_news
SELECT news_id, title, published_at, news_date FROM timed_news WHERE has_text
