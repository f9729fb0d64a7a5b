SELECT coalesce(project, 'NoProject') AS project,
    count(*) AS record_count,
    count(DISTINCT coalesce(issue_number, -1)) AS ticket_count,
    sum(coalesce(len(comments), 0))::BIGINT AS comment_count,
    max(coalesce(updated, 0)) AS last_updated
FROM issues
GROUP BY 1
