-- The return from each complete bar to the next, where there is one.
-- uses: complete_bars
SELECT symbol, trade_date,
       close_price / nullif(lag(close_price) OVER history, 0) - 1 AS daily_return
FROM complete_bars
WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY daily_return IS NOT NULL
