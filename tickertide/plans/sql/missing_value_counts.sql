-- uses: align_calendar
WITH cells AS (
    SELECT symbol,
           unnest(['open_price', 'high_price', 'low_price', 'close_price', 'volume']) AS field,
           unnest([open_price, high_price, low_price, close_price, volume]) AS value
    FROM align_calendar
)
SELECT symbol, field, count(*) AS calendar_days, count(*) - count(value) AS missing_count
FROM cells
GROUP BY ALL
