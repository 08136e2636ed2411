-- uses: forward_fill_closes, daily_returns
WITH RECURSIVE rolled AS MATERIALIZED (
    SELECT *, row_number() OVER history AS n,
           avg(close_price) OVER (history ROWS 19 PRECEDING) AS mean,
           stddev_samp(close_price) OVER (history ROWS 19 PRECEDING) AS deviation,
           100 * sum(greatest(price_change, 0)) OVER (history ROWS 13 PRECEDING)
               / nullif(sum(abs(price_change)) OVER (history ROWS 13 PRECEDING), 0) AS strength
    FROM daily_returns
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
SELECT symbol, trade_date, rolled.close_price, daily_return,
       CASE WHEN n >= 20 THEN mean END AS sma_20,
       sma_20 + 2 * deviation AS upper_band,
       sma_20 - 2 * deviation AS lower_band,
       CASE WHEN n >= 15 THEN strength END AS rsi,
       CASE WHEN round(rsi, 6) > 70 THEN 'overbought' WHEN round(rsi, 6) < 30 THEN 'oversold'
            WHEN rsi IS NOT NULL THEN 'neutral' END AS rsi_zone,
       fast - slow AS macd,
       signal AS signal_line
FROM forward_fill_closes
LEFT JOIN (rolled JOIN averages USING (symbol, n)) USING (symbol, trade_date)
