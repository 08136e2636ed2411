-- Every feature value scaled by its symbol's train range.
-- uses: feature_values, fit_scalers
SELECT symbol, trade_date, split, feature,
       (value - min_value) / coalesce(nullif(max_value - min_value, 0), 1) AS value
FROM feature_values JOIN fit_scalers USING (symbol, feature)
