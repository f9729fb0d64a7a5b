-- Needs: bags, and settings with a last_fold to train on. Gives: outcomes on fold 0 per model.
training AS (
    SELECT model, doc, label FROM stored JOIN settings ON fold BETWEEN 1 AND last_fold
    WHERE is_labelled
),
testing AS (
    SELECT unnest((SELECT list(model) FROM settings)) AS model, doc
    FROM stored WHERE is_labelled AND fold = 0
),
{{predictions}},
outcomes AS (
    SELECT *, correct / nullif(total, 0) AS accuracy
    FROM (
        SELECT *,
            (SELECT count(*) FROM training WHERE model = s.model) AS train_issues,
            (SELECT count(*) FROM model_terms WHERE model = s.model) AS vocabulary_size,
            (SELECT count(*) FROM predictions WHERE model = s.model AND predicted = label)
                AS correct,
            (SELECT count(*) FROM testing WHERE model = s.model) AS total
        FROM settings AS s
    )
)
