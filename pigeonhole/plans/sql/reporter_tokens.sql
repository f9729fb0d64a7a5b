WITH
{{records}},
texts AS (SELECT doc, login, replace(login, ' ', '_') AS text FROM stored),
{{words}}
SELECT word AS token, count(DISTINCT doc) AS issue_count, count(DISTINCT login) AS login_count,
    min(login) AS first_login
FROM words
GROUP BY word
