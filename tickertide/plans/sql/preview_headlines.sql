SELECT news_id, (row_number() OVER (ORDER BY news_id))::INTEGER AS row_no, published_raw, title
FROM news_articles
QUALIFY row_no <= 50
