-- uses: macd_lines
WITH crossings AS (
    SELECT symbol, trade_date,
           CASE WHEN macd > signal_line THEN 'bullish' ELSE 'bearish' END AS direction,
           macd, signal_line
    FROM macd_lines
    WHERE abs(macd - signal_line) > 1e-8
    QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY trade_date)
)
SELECT *, lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_cross_date
FROM crossings
