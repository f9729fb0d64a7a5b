WITH
{{records}},
moves AS (
    SELECT project, issue_number, lag(label) OVER ticket AS from_subsystem, label AS to_subsystem,
        row_number() OVER ticket AS place
    FROM snapshots
    WINDOW ticket AS (PARTITION BY project, issue_number ORDER BY coalesce(updated, 0), update_id)
    QUALIFY from_subsystem <> to_subsystem
)
SELECT from_subsystem, to_subsystem, count(*) AS move_count,
    count(DISTINCT (project, issue_number)) AS ticket_count,
    count(*) FILTER (place = last_place) AS final_count
FROM (SELECT *, max(place) OVER (PARTITION BY project, issue_number) AS last_place FROM moves)
GROUP BY from_subsystem, to_subsystem
