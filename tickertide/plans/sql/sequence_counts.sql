-- uses: samples
SELECT split, count(y) AS samples, count(DISTINCT symbol) AS symbols,
       max(len(x))::INTEGER AS time_steps, max(len(x[1]))::INTEGER AS features,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM (VALUES ('train'), ('test')) AS splits(split) LEFT JOIN samples USING (split)
GROUP BY split
