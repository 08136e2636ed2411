-- Every raw headline, with whether its title has text and its publication time if readable.
WITH judged AS (
    SELECT *,
           coalesce(regexp_matches(title, '[^\t-\r\x1c-\x1f\x85\p{Z}]'), false) AS has_text,
           CASE WHEN regexp_full_match(published_raw, '\d{4}-\d\d-\d\d'
                         || '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d( UTC|Z|[+-]\d\d:\d\d)?)?')
                 AND published_raw[1:4] BETWEEN '1678' AND '2261'
                THEN try_cast(published_raw[1:19] AS TIMESTAMP)
                     - coalesce(try_cast(ltrim(published_raw[20:], '+') || ':00' AS INTERVAL),
                                INTERVAL 0 HOUR)
           END AS published_at
    FROM news_articles
)
SELECT *, published_at::DATE AS news_date FROM judged
