WITH
{{records}},
{{latest_snapshots}}
SELECT project, issue_number, update_id, updated, summary, subsystem.name AS subsystem_name,
    issue_state.name AS state_name, votes, snapshot_count, first_sent_at
FROM latest_snapshots
JOIN (
    SELECT project, issue_number, count(*) AS snapshot_count, min(sent_at) AS first_sent_at
    FROM snapshots GROUP BY ALL
) USING (project, issue_number)
