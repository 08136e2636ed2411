-- The dated headlines with their scores.
-- uses: timed_news, score_headlines
SELECT news_id, title, stock_symbol, published_at, news_date, score,
       make_timestamp(epoch_us(received_at)) AS received_at
FROM timed_news JOIN score_headlines USING (news_id)
WHERE news_date IS NOT NULL
