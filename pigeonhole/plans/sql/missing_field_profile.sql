SELECT project, field_name,
    count(*) FILTER (text IS NULL) AS absent_count,
    count(*) FILTER (text = '') AS empty_count,
    count(*) FILTER (text <> '') AS filled_count,
    absent_count / count(*) AS absent_share
FROM (
    SELECT coalesce(project, 'NoProject') AS project,
        unnest(['summary', 'description', 'reporter', 'subsystem_name', 'subsystem_id'])
            AS field_name,
        unnest([summary, description, reporter.short_name, subsystem.name, subsystem.id]) AS text
    FROM issues
)
GROUP BY project, field_name
