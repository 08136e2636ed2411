-- uses: scored_news
SELECT news_id, published_at, received_at, stock_symbol, score FROM scored_news
