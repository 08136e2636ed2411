-- uses: timed_news
SELECT count(*) AS total_rows,
       count(*) FILTER (title IS NULL) AS null_titles,
       count(*) FILTER (title = '') AS empty_titles,
       count(*) FILTER (title <> '' AND NOT has_text) AS blank_titles,
       count(*) FILTER (has_text) AS kept_rows,
       count(*) FILTER (has_text AND published_at IS NULL) AS undated_rows
FROM timed_news
