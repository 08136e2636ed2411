-- uses: watchlist_members, distinct_bars
WITH list_dates AS (
    SELECT DISTINCT watchlist_id, trade_date
    FROM watchlist_members JOIN distinct_bars USING (symbol)
    WHERE trade_date BETWEEN DATE '2010-01-01' AND DATE '2024-01-08'
)
SELECT watchlist_id, trade_date, list(close_price ORDER BY symbol_index) AS closes
FROM list_dates
JOIN watchlist_members USING (watchlist_id)
LEFT JOIN distinct_bars USING (symbol, trade_date)
GROUP BY ALL
