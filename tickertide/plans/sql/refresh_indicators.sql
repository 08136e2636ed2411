-- uses: upsert_price_bars
WITH RECURSIVE changes AS (
    SELECT symbol, trade_date, close_price, volume, row_number() OVER history AS n,
           close_price - lag(close_price) OVER history AS change
    FROM upsert_price_bars
    WHERE trade_date >= DATE '2010-01-01' AND COLUMNS(* EXCLUDE download_id) IS NOT NULL
    WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
), rolled AS MATERIALIZED (
    SELECT *, avg(close_price) OVER (history ROWS 19 PRECEDING) AS sma_20,
           stddev_samp(close_price) OVER (history ROWS 19 PRECEDING) AS deviation,
           100 * sum(greatest(change, 0)) OVER (history ROWS 13 PRECEDING)
               / nullif(sum(abs(change)) OVER (history ROWS 13 PRECEDING), 0) AS rsi
    FROM changes
    WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
), averages AS (
    SELECT symbol, n, close_price AS fast, close_price AS slow, 0e0 AS signal
    FROM rolled WHERE n = 1
    UNION ALL
    SELECT bar.symbol, bar.n,
           fast + 2 / 13 * (close_price - fast) AS new_fast,
           slow + 2 / 27 * (close_price - slow) AS new_slow,
           signal + 2 / 10 * (new_fast - new_slow - signal)
    FROM averages JOIN rolled AS bar ON bar.symbol = averages.symbol AND bar.n = averages.n + 1
)
SELECT symbol, trade_date, close_price, volume, rsi, fast - slow AS macd, signal AS signal_line,
       sma_20, sma_20 + 2 * deviation AS upper_band, sma_20 - 2 * deviation AS lower_band
FROM rolled JOIN averages USING (symbol, n)
WHERE n >= 20 AND rsi IS NOT NULL
