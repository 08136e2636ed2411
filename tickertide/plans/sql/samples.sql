-- The samples of both sets: each scaled row that has 60 rows before it.
-- uses: scaled_features
SELECT symbol, trade_date, split,
       list([close_price, volume, rsi, macd, signal_line, upper_band, lower_band, sentiment])
           OVER (history ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS x,
       close_price AS y
FROM scaled_features
WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY row_number() OVER history > 60
    AND count(*) FILTER (split = 'train') OVER (PARTITION BY symbol) >= 60
