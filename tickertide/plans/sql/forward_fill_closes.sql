-- uses: align_calendar
SELECT cell.symbol, cell.trade_date, known.close_price, known.trade_date AS observed_on
FROM align_calendar AS cell
ASOF LEFT JOIN (SELECT * FROM align_calendar WHERE close_price IS NOT NULL) AS known
    ON cell.symbol = known.symbol AND cell.trade_date >= known.trade_date
