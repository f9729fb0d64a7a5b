WITH
{{waiting_predictions}}
SELECT project_name AS project,
    if(is_labelled, label, coalesce(predicted, 'No Subsystem')) AS subsystem_name,
    coalesce(issue_state.name, 'NoState') AS state_name,
    count(*) FILTER (is_labelled) AS labelled_count,
    count(*) FILTER (NOT is_labelled) AS predicted_count,
    sum(if(votes > 0, votes, 0))::BIGINT AS vote_total
FROM stored LEFT JOIN winners USING (doc)
GROUP BY 1, 2, 3
