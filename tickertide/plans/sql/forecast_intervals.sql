-- uses: averaged_closes
WITH ratios AS (
    SELECT symbol, quantile_cont(close_price / prediction, [0.05, 0.95]) AS factors
    FROM averaged_closes
    WHERE split = 'train' AND prediction <> 0
    GROUP BY symbol
    HAVING count(*) >= 20
)
SELECT symbol, trade_date, close_price, prediction,
       prediction * factors[1] AS lower_bound,
       prediction * factors[2] AS upper_bound,
       close_price BETWEEN least(lower_bound, upper_bound) - 1e-8
                       AND greatest(lower_bound, upper_bound) + 1e-8 AS is_covered
FROM averaged_closes JOIN ratios USING (symbol)
WHERE split = 'test'
