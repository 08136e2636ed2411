-- uses: unpack_price_downloads
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume,
       download_id, fetched_at
FROM unpack_price_downloads
WHERE is_complete
QUALIFY row_number() OVER (PARTITION BY symbol
                           ORDER BY trade_date DESC, fetched_at DESC, download_id DESC) = 1
