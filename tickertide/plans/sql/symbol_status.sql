-- uses: watchlist_members, complete_bars, technical_indicators, feature_table
WITH counted AS (
    SELECT symbol,
           symbol IN (SELECT symbol FROM watchlist_members) AS is_requested,
           (SELECT count(*) FROM complete_bars WHERE symbol = known.symbol) AS bar_rows,
           (SELECT count(*) FROM technical_indicators WHERE symbol = known.symbol)
               AS indicator_rows,
           (SELECT count(*) FROM feature_table WHERE symbol = known.symbol) AS joined_rows
    FROM (SELECT symbol FROM daily_bars UNION SELECT symbol FROM watchlist_members) AS known
)
SELECT *, CASE WHEN bar_rows = 0 THEN 'no_data'
               WHEN indicator_rows = 0 THEN 'no_indicators'
               WHEN joined_rows = 0 THEN 'no_sentiment'
               WHEN joined_rows < 74 THEN 'too_short' ELSE 'ok' END AS status
FROM counted
