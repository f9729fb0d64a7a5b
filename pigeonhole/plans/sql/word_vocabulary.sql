WITH docs AS (SELECT record_id AS doc, * FROM issues),
{{plain_texts}},
{{words}}
SELECT word,
    count(*) FILTER (field = 'summary') AS summary_count,
    count(*) FILTER (field = 'description') AS description_count,
    count(DISTINCT doc) AS issue_count
FROM words
GROUP BY word
