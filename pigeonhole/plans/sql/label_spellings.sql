WITH
{{records}},
sizes AS (SELECT label, count(*) AS issue_count FROM stored WHERE is_labelled GROUP BY label)
SELECT *, first(label) OVER alike AS usual_label, first(issue_count) OVER alike AS usual_count
FROM sizes
WINDOW alike AS (PARTITION BY lower(trim(label, ' ')) ORDER BY issue_count DESC, label)
QUALIFY label <> usual_label
