-- The feature table with one row per feature.
-- uses: feature_table
UNPIVOT (SELECT * REPLACE (volume::DOUBLE AS volume) FROM feature_table)
ON COLUMNS(* EXCLUDE (symbol, trade_date, split)) INTO NAME feature VALUE value
