-- uses: complete_bars, relative_strength, macd_lines, bollinger_bands
SELECT symbol, trade_date, complete_bars.close_price, volume,
       rsi, macd, signal_line, sma_20, upper_band, lower_band
FROM complete_bars
JOIN relative_strength USING (symbol, trade_date)
JOIN macd_lines USING (symbol, trade_date)
JOIN bollinger_bands USING (symbol, trade_date)
WHERE sma_20 IS NOT NULL AND rsi IS NOT NULL
