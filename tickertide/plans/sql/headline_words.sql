-- The words of each cleaned title, stripped of punctuation, with their place in the title.
-- uses: clean_headlines
WITH split AS (
    SELECT news_id, regexp_split_to_array(title, '[\t-\r\x1c-\x1f\x85\p{Z}]+') AS pieces
    FROM clean_headlines
), stripped AS (
    SELECT news_id,
           generate_subscripts(pieces, 1) AS place,
           regexp_replace(unnest(pieces), '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS word
    FROM split
)
SELECT news_id, place, lower(word) AS token, word = upper(word) AND word <> lower(word) AS is_upper
FROM stripped
WHERE length(word) >= 2
