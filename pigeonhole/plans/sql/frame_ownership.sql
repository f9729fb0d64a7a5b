WITH
{{records}},
docs AS (SELECT * FROM stored),
{{plain_texts}},
{{frames}},
mentions AS (
    SELECT *, count(*) FILTER (is_labelled) OVER (PARTITION BY token, label) AS label_rows
    FROM (SELECT DISTINCT doc, token FROM frames) JOIN stored USING (doc)
)
SELECT token, count(*) AS issue_count,
    count(*) FILTER (is_labelled) AS labelled_count,
    count(DISTINCT label) FILTER (is_labelled) AS label_count,
    first(label ORDER BY label_rows DESC, label) FILTER (is_labelled) AS top_subsystem,
    max(label_rows) / nullif(labelled_count, 0) AS top_share
FROM mentions
GROUP BY token
