-- uses: complete_bars
WITH changes AS (
    SELECT symbol, trade_date, row_number() OVER history AS n,
           close_price - lag(close_price) OVER history AS change
    FROM complete_bars
    WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
), means AS (
    SELECT *, avg(greatest(change, 0)) OVER recent AS gains,
           avg(greatest(-change, 0)) OVER recent AS losses
    FROM changes
    WINDOW recent AS (PARTITION BY symbol ORDER BY trade_date ROWS 13 PRECEDING)
)
SELECT symbol, trade_date,
       CASE WHEN change > 0 THEN change WHEN n > 1 THEN 0 END AS gain,
       CASE WHEN change < 0 THEN -change WHEN n > 1 THEN 0 END AS loss,
       CASE WHEN n >= 14 THEN 100 * gains / nullif(gains + losses, 0) END AS rsi,
       CASE WHEN n >= 15 THEN rsi END AS rsi_strict,
       CASE WHEN round(rsi_strict, 6) > 70 THEN 'overbought'
            WHEN round(rsi_strict, 6) < 30 THEN 'oversold'
            WHEN rsi_strict IS NOT NULL THEN 'neutral' END AS rsi_zone
FROM means
