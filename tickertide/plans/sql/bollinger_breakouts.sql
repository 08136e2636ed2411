-- uses: bollinger_bands
WITH sided AS (
    SELECT *, CASE WHEN close_price - upper_band > 1e-8 THEN 'above'
                   WHEN lower_band - close_price > 1e-8 THEN 'below' END AS side
    FROM bollinger_bands
)
SELECT symbol, trade_date, side, close_price,
       CASE side WHEN 'above' THEN upper_band ELSE lower_band END AS band,
       lead(close_price, 5) OVER history / nullif(close_price, 0) - 1 AS later_return
FROM sided
WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY side IS NOT NULL AND side IS DISTINCT FROM lag(side) OVER history
