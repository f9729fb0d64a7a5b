WITH
{{records}},
texts AS (SELECT doc, description AS text FROM snapshots),
{{frames}}
SELECT sent_date, label AS subsystem_name, count(*) AS snapshot_count,
    count(DISTINCT (project, issue_number)) AS ticket_count,
    count(*) FILTER (doc IN (SELECT doc FROM frames)) AS trace_count
FROM snapshots
GROUP BY sent_date, label
