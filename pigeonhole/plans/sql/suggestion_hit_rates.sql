WITH
{{other_fold_predictions}},
{{suggestions}},
found AS (SELECT suggestion_rank FROM suggestions JOIN stored USING (doc, label))
SELECT range::INT AS suggestion_count,
    count(suggestion_rank) AS hits,
    (SELECT count(*) FROM testing) AS total,
    hits / (SELECT nullif(count(*), 0) FROM testing) AS hit_rate
FROM range(1, 4) LEFT JOIN found ON suggestion_rank <= range
GROUP BY range
