WITH
{{records}},
texts AS (SELECT doc, description AS text FROM stored),
{{frames}},
crashes AS (
    SELECT *, count(*) FILTER (is_labelled) OVER (PARTITION BY signature, label) AS label_rows
    FROM (
        SELECT doc, string_agg(token, chr(10) ORDER BY frame_position) AS signature
        FROM frames GROUP BY doc
    )
    JOIN stored USING (doc)
)
SELECT signature, count(*) AS issue_count,
    count(DISTINCT project_name) AS project_count,
    count(DISTINCT login) AS reporter_count,
    min(created) FILTER (created > 0) AS first_created,
    max(created) FILTER (created > 0) AS last_created,
    first(label ORDER BY label_rows DESC, label) FILTER (is_labelled) AS top_subsystem
FROM crashes
GROUP BY signature
