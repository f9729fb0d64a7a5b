WITH
{{waiting_predictions}},
assignments AS (
    SELECT DISTINCT doc, project_name, label, person.short_name AS assignee
    FROM (SELECT *, unnest(assignees) AS person FROM stored WHERE is_labelled)
    WHERE person.short_name <> ''
),
experience AS (
    SELECT label AS handled_label, project_name AS handled_project, assignee, count(*) AS times,
        if(grouping(project_name) = 0, 'project', 'tracker') AS scope
    FROM assignments
    GROUP BY GROUPING SETS ((label, project_name, assignee), (label, assignee))
)
SELECT record_id, predicted, assignee, coalesce(times, 0) AS handled,
    coalesce(scope, 'none') AS basis
FROM predictions
LEFT JOIN experience
    ON handled_label = predicted AND coalesce(handled_project, project_name) = project_name
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY scope, times DESC, assignee) = 1
