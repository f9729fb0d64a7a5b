WITH
{{other_fold_predictions}}
SELECT label, support, coalesce(times, 0) AS predicted_count, hits,
    hits / times AS precision_score,
    hits / support AS recall_score,
    2 * hits / (support + predicted_count) AS f1_score
FROM (
    SELECT label, count(*) AS support, count(*) FILTER (predicted = label) AS hits
    FROM predictions GROUP BY label
)
LEFT JOIN (SELECT predicted, count(*) AS times FROM predictions GROUP BY ALL) ON predicted = label
