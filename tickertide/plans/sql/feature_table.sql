-- uses: technical_indicators
SELECT symbol, trade_date,
       CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
                 <= (4 * count(*) OVER (PARTITION BY symbol) + 4) // 5
            THEN 'train' ELSE 'test' END AS split,
       close_price, volume, rsi, macd, signal_line, upper_band, lower_band, sentiment
FROM technical_indicators JOIN market_sentiment ON sentiment_date = trade_date
