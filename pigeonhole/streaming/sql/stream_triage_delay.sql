WITH
{{records}},
waits AS (
    SELECT project, issue_number, min(sent_at) AS waiting_since
    FROM snapshots WHERE NOT is_labelled GROUP BY ALL
)
SELECT w.*, sent_at AS triaged_at, label AS subsystem_name,
    (epoch_us(sent_at) - epoch_us(waiting_since)) // 1000000 AS delay_seconds
FROM waits AS w
LEFT JOIN snapshots AS s
    ON s.project = w.project AND s.issue_number = w.issue_number
    AND is_labelled AND sent_at > waiting_since
QUALIFY row_number() OVER (PARTITION BY w.project, w.issue_number ORDER BY sent_at, update_id) = 1
