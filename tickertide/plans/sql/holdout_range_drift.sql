-- uses: scaled_values
SELECT symbol, feature, count(*) AS test_rows,
       count(*) FILTER (value < -0.000001) AS rows_below,
       count(*) FILTER (value > 1.000001) AS rows_above,
       min(value) AS scaled_min, max(value) AS scaled_max
FROM scaled_values
WHERE split = 'test'
GROUP BY ALL
