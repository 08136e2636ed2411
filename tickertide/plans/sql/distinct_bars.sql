-- The stored bars of all dates without copies, and with null in place of NaN.
SELECT DISTINCT symbol, trade_date,
       CASE WHEN NOT isnan(COLUMNS('_price$')) THEN COLUMNS('_price$') END, volume
FROM daily_bars
