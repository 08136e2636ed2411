-- uses: forward_fill_closes
SELECT symbol, trade_date, close_price,
       close_price - lag(close_price) OVER history AS price_change,
       close_price / nullif(lag(close_price) OVER history, 0) - 1 AS daily_return
FROM forward_fill_closes
WHERE close_price IS NOT NULL
WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
