-- Every feature row with the mean of the 20 closes before it, where it has that many.
-- uses: feature_table
SELECT *, CASE WHEN count(*) OVER earlier = 20 THEN avg(close_price) OVER earlier END AS prediction
FROM feature_table
WINDOW earlier AS (PARTITION BY symbol ORDER BY trade_date
                   ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
