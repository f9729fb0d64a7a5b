WITH
{{records}},
people AS (
    SELECT doc, person.short_name AS assignee, count(*) OVER (PARTITION BY doc) AS team_size
    FROM (SELECT doc, unnest(assignees) AS person FROM stored)
    WHERE person.short_name <> ''
    GROUP BY doc, assignee
),
remarks AS (
    SELECT doc, c.author.short_name AS assignee, count(*) AS written
    FROM (SELECT doc, unnest(comments) AS c FROM stored)
    WHERE c.deleted IS NOT TRUE
    GROUP BY ALL
)
SELECT assignee, label AS subsystem_name, coalesce(priority.name, 'NoPriority') AS priority_name,
    count(*) AS issue_count, sum(1 / team_size) AS shared_load,
    coalesce(sum(written), 0)::BIGINT AS own_comments
FROM people JOIN stored USING (doc) LEFT JOIN remarks USING (doc, assignee)
GROUP BY 1, 2, 3
