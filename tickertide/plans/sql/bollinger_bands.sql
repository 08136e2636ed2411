-- uses: complete_bars
WITH rolled AS (
    SELECT symbol, trade_date, close_price,
           CASE WHEN count(*) OVER recent = 20 THEN avg(close_price) OVER recent END AS sma_20,
           CASE WHEN count(*) OVER recent = 20 THEN stddev_samp(close_price) OVER recent END
               AS std_20
    FROM complete_bars
    WINDOW recent AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
)
SELECT *, sma_20 + 2 * std_20 AS upper_band, sma_20 - 2 * std_20 AS lower_band FROM rolled
