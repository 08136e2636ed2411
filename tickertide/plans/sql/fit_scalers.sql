-- uses: feature_values
SELECT symbol, feature, count(*) AS train_rows, min(value) AS min_value, max(value) AS max_value
FROM feature_values
WHERE split = 'train'
GROUP BY ALL
