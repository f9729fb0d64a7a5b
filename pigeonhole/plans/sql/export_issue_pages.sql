WITH
{{records}},
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY exported_project ORDER BY coalesce(issue_number, -1), record_id
    ) - 1 AS place
    FROM (
        SELECT *, regexp_replace(project_name, {{forbidden_in_xml}}, '', 'g') AS exported_project
        FROM stored
    )
)
SELECT exported_project AS project,
    place // 1000 * 1000 AS page_offset,
    (place % 1000 + 1)::INT AS issue_position,
    coalesce(issue_number, -1) AS issue_number,
    regexp_replace(coalesce(summary, ''), {{forbidden_in_xml}}, '', 'g') AS summary,
    regexp_replace(coalesce(description, ''), {{forbidden_in_xml}}, '', 'g') AS description,
    regexp_replace(label, {{forbidden_in_xml}}, '', 'g') AS subsystem_name,
    coalesce(len(assignees), 0)::INT AS assignee_count,
    [
        regexp_replace(coalesce(c.text, ''), {{forbidden_in_xml}}, '', 'g')
        FOR c IN coalesce(comments, [])
    ] AS comment_texts
FROM placed
