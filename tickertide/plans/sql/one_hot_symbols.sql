-- uses: watchlist_members, scaled_features
SELECT watchlist_id, symbol, trade_date, symbol_index,
       [close_price, volume, rsi, macd, signal_line, upper_band, lower_band, sentiment]
           || [(flag = symbol_index)::DOUBLE FOR flag IN range(list_size)] AS features
FROM watchlist_members JOIN scaled_features USING (symbol)
