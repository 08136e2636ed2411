WITH quotes AS (
    SELECT DISTINCT download_id, symbol, trade_date,
           make_timestamp(epoch_us(fetched_at)) AS fetched_at,
           CASE WHEN NOT isnan(COLUMNS('_price$')) THEN COLUMNS('_price$') END, volume
    FROM (SELECT download_id, trade_date, fetched_at, unnest(quotes, recursive := true)
          FROM price_downloads)
)
SELECT *, open_price + high_price + low_price + close_price + volume IS NOT NULL AS is_complete
FROM quotes
WHERE coalesce(open_price, high_price, low_price, close_price, volume) IS NOT NULL
