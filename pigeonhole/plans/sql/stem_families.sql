WITH docs AS (SELECT record_id AS doc, * FROM issues),
{{plain_texts}},
{{words}},
{{stems}}
SELECT stem, count(DISTINCT word) AS word_count, count(*) AS occurrences,
    count(DISTINCT doc) AS issue_count, first(word ORDER BY uses DESC, word) AS display_word
FROM (SELECT *, count(*) OVER (PARTITION BY word) AS uses FROM words) JOIN stems USING (word)
GROUP BY stem
