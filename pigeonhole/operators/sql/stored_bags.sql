-- Gives: records, and the bags of those that come from issues.
{{records}},
docs AS (SELECT * FROM stored),
{{issue_bags}}
