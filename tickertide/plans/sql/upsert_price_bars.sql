-- uses: distinct_bars, unpack_price_downloads
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume, download_id
FROM (SELECT * FROM distinct_bars
      UNION ALL BY NAME
      SELECT * FROM unpack_price_downloads WHERE is_complete)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date
                           ORDER BY fetched_at DESC NULLS LAST, download_id DESC) = 1
