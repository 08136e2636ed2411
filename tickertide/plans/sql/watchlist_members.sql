-- The distinct symbols of each list, numbered from 0 by first appearance.
SELECT watchlist_id, symbol,
       (row_number() OVER (PARTITION BY watchlist_id ORDER BY min(place)) - 1)::INTEGER
           AS symbol_index,
       count(*) OVER (PARTITION BY watchlist_id) AS list_size
FROM (SELECT watchlist_id, unnest(symbols) AS symbol, generate_subscripts(symbols, 1) AS place
      FROM watchlists)
GROUP BY watchlist_id, symbol
