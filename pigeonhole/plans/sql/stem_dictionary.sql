WITH docs AS (SELECT record_id AS doc, * FROM issues),
{{plain_texts}},
{{words}},
{{stems}}
SELECT word, stem FROM stems
