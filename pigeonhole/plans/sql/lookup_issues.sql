WITH
{{records}},
newest AS (
    SELECT project, issue_number, record_id, display_id, coalesce(summary, '') AS summary,
        label AS subsystem_name, coalesce(issue_state.name, 'NoState') AS state_name
    FROM stored
    QUALIFY row_number() OVER (
        PARTITION BY project, issue_number ORDER BY coalesce(updated, 0) DESC, record_id DESC
    ) = 1
)
SELECT DISTINCT request_id, record_id IS NOT NULL AS found,
    record_id, display_id, summary, subsystem_name, state_name
FROM issue_lookups LEFT JOIN newest USING (project, issue_number)
