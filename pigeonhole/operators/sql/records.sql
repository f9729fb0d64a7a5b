-- Gives: records, with the views stored (from issues) and snapshots (from issue_updates).
records AS (
    SELECT *,
        coalesce(project, 'NoProject') AS project_name,
        coalesce(subsystem.name, 'NoSubsystem') AS label,
        coalesce(subsystem.id, '') AS subsystem_id,
        coalesce(reporter.short_name, 'NoName') AS login,
        label <> 'No Subsystem' AND subsystem_id <> 'No Subsystem' AS is_labelled,
        project_name || '-' || coalesce(issue_number, -1) AS display_id,
        (('0x' || left(md5(display_id), 7))::BIGINT % 11)::INT AS fold
    FROM (
        SELECT 'record ' || record_id AS doc, * FROM issues
        UNION ALL BY NAME
        SELECT DISTINCT ON (update_id) 'update ' || update_id AS doc, * FROM issue_updates
    )
),
stored AS (SELECT * FROM records WHERE record_id IS NOT NULL),
snapshots AS (
    SELECT *, make_timestamp(epoch_us(sent_at))::DATE AS sent_date
    FROM records WHERE update_id IS NOT NULL
)
