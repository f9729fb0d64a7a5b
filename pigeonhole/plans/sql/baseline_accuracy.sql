WITH
{{stored_bags}},
training AS (SELECT 0 AS model, doc, label FROM stored WHERE is_labelled AND fold <> 0),
testing AS (SELECT 0 AS model, doc FROM stored WHERE is_labelled AND fold = 0),
{{standard_settings}},
{{predictions}},
seen AS (SELECT * FROM stored SEMI JOIN training USING (doc)),
guesses AS (
    SELECT label, predicted,
        (
            SELECT label FROM seen GROUP BY label ORDER BY count(*) DESC, label LIMIT 1
        ) AS overall,
        (
            SELECT label FROM seen WHERE login = p.login
            GROUP BY label ORDER BY count(*) DESC, label LIMIT 1
        ) AS of_reporter,
        (
            SELECT label FROM seen WHERE project_name = p.project_name
            GROUP BY label ORDER BY count(*) DESC, label LIMIT 1
        ) AS of_project
    FROM predictions AS p
)
SELECT *, correct / nullif(total, 0) AS accuracy
FROM (
    SELECT unnest(['majority', 'reporter', 'project', 'naive_bayes']) AS predictor,
        unnest([
            count(*) FILTER (label = overall),
            count(*) FILTER (label = coalesce(of_reporter, overall)),
            count(*) FILTER (label = coalesce(of_project, overall)),
            count(*) FILTER (label = predicted)
        ]) AS correct,
        count(*) AS total
    FROM guesses
)
