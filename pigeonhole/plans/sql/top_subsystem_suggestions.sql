WITH
{{waiting_predictions}},
{{suggestions}}
SELECT record_id, suggestion_rank, label, score, if(share < 1e-12, 0, share) AS probability
FROM (
    SELECT record_id, suggestion_rank, s.label, s.score,
        exp(s.score - p.score) * confidence AS share
    FROM suggestions JOIN scores AS s USING (doc, label) JOIN predictions AS p USING (doc)
)
