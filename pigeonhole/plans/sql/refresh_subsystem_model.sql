WITH
{{records}},
{{survivors}},
docs AS (SELECT * FROM survivors WHERE is_labelled),
{{issue_bags}},
training AS (SELECT 0 AS model, doc, label FROM docs),
{{standard_settings}},
{{models}}
SELECT label, issue_count, term_count, total_weight, log_prior, vocabulary_size FROM labels
