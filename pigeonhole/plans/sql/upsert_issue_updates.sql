WITH
{{records}},
{{survivors}}
SELECT project, issue_number,
    CASE WHEN NOT was_stored THEN 'inserted' WHEN record_id IS NULL THEN 'updated' ELSE 'kept' END
        AS outcome,
    coalesce(update_id, record_id) AS source_id,
    updated, summary, subsystem.name AS subsystem_name, issue_state.name AS state_name,
    coalesce(len(comments), 0)::INT AS comment_count
FROM survivors
