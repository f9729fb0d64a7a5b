WITH
{{records}},
waits AS (
    SELECT doc, min(c.created - created) AS wait
    FROM (SELECT doc, created, login, unnest(comments) AS c FROM stored WHERE created > 0)
    WHERE c.deleted IS NOT TRUE AND c.created >= created
        AND coalesce(c.author.short_name, '') <> login
    GROUP BY doc
)
SELECT subsystem_name, issue_count, n AS answered_count,
    rising[ceil(n / 2)::BIGINT] AS median_wait_ms,
    rising[ceil(9 * n / 10)::BIGINT] AS p90_wait_ms,
    mean_wait_ms
FROM (
    SELECT label AS subsystem_name, count(*) AS issue_count, count(wait) AS n,
        list(wait ORDER BY wait NULLS LAST) AS rising, avg(wait) AS mean_wait_ms
    FROM stored LEFT JOIN waits USING (doc)
    WHERE created > 0
    GROUP BY label
)
