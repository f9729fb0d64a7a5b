WITH
{{records}},
texts AS (SELECT doc, description AS text FROM snapshots),
{{frames}},
reports AS (
    SELECT token, sent_at, project, issue_number,
        epoch_us(sent_at) - epoch_us(lag(sent_at) OVER (PARTITION BY token ORDER BY sent_at)) AS gap
    FROM frames JOIN snapshots USING (doc)
    WHERE frame_position = 1
),
sessions AS (
    SELECT *,
        count(*) FILTER (gap > 21600000000) OVER (PARTITION BY token ORDER BY sent_at) AS burst
    FROM reports
)
SELECT token AS top_frame, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
    count(*) AS snapshot_count, count(DISTINCT (project, issue_number)) AS ticket_count
FROM sessions
GROUP BY token, burst
HAVING ticket_count >= 2
