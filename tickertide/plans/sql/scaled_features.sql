-- uses: scaled_values
PIVOT scaled_values
ON feature IN ('close_price', 'volume', 'rsi', 'macd', 'signal_line', 'upper_band', 'lower_band',
               'sentiment')
USING first(value)
