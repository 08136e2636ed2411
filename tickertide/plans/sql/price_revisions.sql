-- uses: distinct_bars, upsert_price_bars
WITH compared AS (
    SELECT symbol,
           [old.open_price, old.high_price, old.low_price, old.close_price, old.volume] AS was,
           [new.open_price, new.high_price, new.low_price, new.close_price, new.volume] AS becomes,
           CASE WHEN old.trade_date IS NULL THEN 'added'
                WHEN list_count(was) < 5 THEN 'completed'
                WHEN was = becomes THEN 'confirmed' ELSE 'revised' END AS effect,
           abs(new.close_price / nullif(old.close_price, 0) - 1) AS close_change
    FROM upsert_price_bars AS new LEFT JOIN distinct_bars AS old USING (symbol, trade_date)
    WHERE download_id IS NOT NULL
)
SELECT symbol,
       count(*) FILTER (effect = 'added') AS added,
       count(*) FILTER (effect = 'completed') AS completed,
       count(*) FILTER (effect = 'revised') AS revised,
       count(*) FILTER (effect = 'confirmed') AS confirmed,
       max(close_change) AS largest_close_change
FROM compared
GROUP BY symbol
