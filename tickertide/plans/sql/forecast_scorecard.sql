-- uses: averaged_closes
SELECT symbol, count(*) AS test_rows, count(prediction) AS scored_rows,
       avg(abs(close_price - prediction)) AS mae,
       sqrt(avg((close_price - prediction) ** 2)) AS rmse,
       CASE WHEN scored_rows < 2 THEN NULL
            WHEN count(DISTINCT close_price) FILTER (prediction IS NOT NULL) = 1
                THEN (rmse < 1e-9)::DOUBLE
            ELSE 1 - rmse ** 2 / var_pop(close_price) FILTER (prediction IS NOT NULL) END AS r2,
       CASE WHEN r2 >= 0.9 THEN 'Excellent' WHEN r2 >= 0.8 THEN 'Very good'
            WHEN r2 >= 0.6 THEN 'Good' ELSE 'Needs improvement' END AS quality,
       avg(sentiment) AS sentiment_mean,
       stddev_samp(sentiment) AS sentiment_std
FROM averaged_closes
WHERE split = 'test'
GROUP BY symbol
