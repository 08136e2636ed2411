-- uses: complete_bars, watchlist_members
WITH moves AS (
    SELECT symbol, trade_date,
           close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS move
    FROM complete_bars WHERE close_price > 0
), daily AS (
    SELECT watchlist_id, year(trade_date)::INTEGER AS trade_year, trade_date, avg(move) AS gain
    FROM watchlist_members JOIN moves USING (symbol)
    WHERE move IS NOT NULL
    GROUP BY ALL
), valued AS (
    SELECT *, product(1 + gain) OVER (held ORDER BY trade_date) AS value,
           row_number() OVER (held ORDER BY gain) = (count(*) OVER held + 19) // 20 AS at_risk
    FROM daily
    WINDOW held AS (PARTITION BY watchlist_id, trade_year)
), peaks AS (
    SELECT *, max(value) OVER (PARTITION BY watchlist_id, trade_year ORDER BY trade_date) AS peak
    FROM valued
)
SELECT watchlist_id, trade_year, count(*) AS return_days,
       arg_max(value, trade_date) - 1 AS total_return,
       stddev_samp(gain) AS volatility,
       -max(gain) FILTER (at_risk) AS value_at_risk,
       max(1 - value / greatest(peak, 1)) AS max_drawdown
FROM peaks
GROUP BY ALL
