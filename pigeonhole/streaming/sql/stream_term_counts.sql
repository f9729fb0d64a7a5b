WITH
{{records}},
{{latest_snapshots}},
docs AS (SELECT * FROM latest_snapshots WHERE is_labelled),
{{issue_bags}}
SELECT label, term, sum(occurrences)::BIGINT AS occurrences, count(*) AS ticket_count
FROM bags JOIN docs USING (doc)
GROUP BY label, term
