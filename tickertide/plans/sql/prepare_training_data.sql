-- uses: feature_table, samples
WITH sizes AS (
    SELECT symbol,
           count(*) FILTER (split = 'train') AS train_rows,
           count(*) FILTER (split = 'test') AS test_rows,
           max(trade_date) FILTER (split = 'train') AS last_train_date,
           min(close_price) FILTER (split = 'train') AS close_min,
           max(close_price) FILTER (split = 'train') AS close_max
    FROM feature_table
    GROUP BY symbol
), totals AS (
    SELECT symbol,
           count(*) FILTER (split = 'train') AS train_samples,
           count(*) FILTER (split = 'test') AS test_samples,
           sum(y) AS label_sum,
           sum(list_dot_product(flatten(x), [(k // 8 + 1) * (k % 8 + 1e0) FOR k IN range(480)]))
               AS input_sum
    FROM samples
    GROUP BY symbol
)
SELECT * FROM sizes JOIN totals USING (symbol)
