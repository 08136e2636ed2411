-- uses: averaged_closes
SELECT symbol, trade_date, close_price, prediction FROM averaged_closes WHERE split = 'test'
