-- uses: complete_bars
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT symbol, trade_date, close_price,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS n
    FROM complete_bars
), averages AS (
    SELECT symbol, trade_date, n, close_price AS fast, close_price AS slow, 0e0 AS signal
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT bar.symbol, bar.trade_date, bar.n,
           fast + 2 / 13 * (close_price - fast) AS new_fast,
           slow + 2 / 27 * (close_price - slow) AS new_slow,
           signal + 2 / 10 * (new_fast - new_slow - signal)
    FROM averages JOIN numbered AS bar ON bar.symbol = averages.symbol AND bar.n = averages.n + 1
)
SELECT symbol, trade_date, fast AS ema_12, slow AS ema_26, fast - slow AS macd,
       signal AS signal_line
FROM averages
