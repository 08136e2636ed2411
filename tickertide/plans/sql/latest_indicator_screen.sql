-- uses: technical_indicators
SELECT symbol, trade_date, (DATE '2024-01-09' - trade_date)::INTEGER AS days_stale,
       close_price, rsi,
       CASE WHEN round(rsi, 6) > 70 THEN 'overbought' WHEN round(rsi, 6) < 30 THEN 'oversold'
            ELSE 'neutral' END AS rsi_zone,
       macd, signal_line,
       (close_price - lower_band) / nullif(upper_band - lower_band, 0) AS band_position
FROM technical_indicators
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
