WITH docs AS (SELECT record_id AS doc, * FROM issues),
{{plain_texts}},
{{words}},
runs AS (
    SELECT doc, [
        word,
        word || ' ' || lead(word) OVER text,
        word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text
    ] AS ngrams
    FROM words
    WINDOW text AS (PARTITION BY doc, field ORDER BY place)
)
SELECT n, ngram, count(*) AS occurrences, count(DISTINCT doc) AS issue_count
FROM (SELECT doc, unnest([1, 2, 3]) AS n, unnest(ngrams) AS ngram FROM runs)
WHERE ngram IS NOT NULL
GROUP BY n, ngram
