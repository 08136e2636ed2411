-- uses: distinct_bars
WITH bars AS (
    SELECT true AS found, * FROM distinct_bars
    WHERE trade_date BETWEEN DATE '2010-01-01' AND DATE '2024-01-08'
), grid AS (
    SELECT symbol, unnest((SELECT list(DISTINCT trade_date) FROM bars)) AS trade_date
    FROM (SELECT DISTINCT symbol FROM bars)
)
SELECT symbol, trade_date, found IS NOT NULL AS has_bar,
       open_price, high_price, low_price, close_price, volume
FROM grid LEFT JOIN bars USING (symbol, trade_date)
