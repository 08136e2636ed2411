-- uses: samples
SELECT symbol, trade_date, x, y FROM samples WHERE split = 'test'
