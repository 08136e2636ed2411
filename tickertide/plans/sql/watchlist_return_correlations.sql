-- uses: watchlist_members, bar_returns
WITH pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS watchlist_count
    FROM watchlist_members AS a JOIN watchlist_members AS b USING (watchlist_id)
    WHERE a.symbol < b.symbol
    GROUP BY ALL
), shared AS (
    SELECT symbol_a, symbol_b, a.daily_return AS x, b.daily_return AS y
    FROM pairs
    JOIN bar_returns AS a ON a.symbol = symbol_a
    JOIN bar_returns AS b ON b.symbol = symbol_b AND b.trade_date = a.trade_date
)
SELECT symbol_a, symbol_b, watchlist_count, count(x) AS shared_days,
       CASE WHEN shared_days >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END
           AS correlation
FROM pairs LEFT JOIN shared USING (symbol_a, symbol_b)
GROUP BY symbol_a, symbol_b, watchlist_count
