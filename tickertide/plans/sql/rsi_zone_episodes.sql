-- uses: relative_strength
WITH runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
               - row_number() OVER (PARTITION BY symbol, rsi_zone ORDER BY trade_date) AS run,
           trade_date = max(trade_date) OVER (PARTITION BY symbol) AS is_last
    FROM relative_strength
)
SELECT symbol, min(trade_date) AS start_date, max(trade_date) AS end_date, rsi_zone,
       count(*) AS bar_count,
       CASE rsi_zone WHEN 'overbought' THEN max(rsi_strict) ELSE min(rsi_strict) END AS extreme_rsi,
       bool_or(is_last) AS is_open
FROM runs
WHERE rsi_zone IN ('overbought', 'oversold')
GROUP BY symbol, rsi_zone, run
