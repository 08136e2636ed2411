-- uses: bar_returns
WITH yearly AS (
    SELECT year(trade_date)::INTEGER AS trade_year, symbol,
           count(*) AS return_count, stddev_samp(daily_return) AS volatility
    FROM bar_returns
    GROUP BY ALL
    HAVING return_count >= 20
)
SELECT trade_year,
       (row_number() OVER (PARTITION BY trade_year
                           ORDER BY round(volatility, 9) DESC, symbol))::INTEGER AS place,
       symbol, return_count, volatility
FROM yearly
QUALIFY place <= 10
