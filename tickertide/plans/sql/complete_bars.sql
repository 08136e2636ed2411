-- uses: distinct_bars
SELECT * FROM distinct_bars
WHERE trade_date BETWEEN DATE '2010-01-01' AND DATE '2024-01-09' AND COLUMNS(*) IS NOT NULL
