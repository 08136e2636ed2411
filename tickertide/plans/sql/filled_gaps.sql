-- uses: forward_fill_closes
WITH gaps AS (
    SELECT symbol, observed_on, close_price, count(*)::INTEGER AS filled_days
    FROM forward_fill_closes
    WHERE observed_on < trade_date
    GROUP BY ALL
)
SELECT gaps.*, resumed.trade_date AS resumed_on,
       resumed.close_price / nullif(gaps.close_price, 0) - 1 AS resume_return
FROM gaps
ASOF LEFT JOIN (SELECT * FROM forward_fill_closes WHERE observed_on = trade_date) AS resumed
    ON gaps.symbol = resumed.symbol AND gaps.observed_on < resumed.trade_date
