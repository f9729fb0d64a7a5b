WITH
{{stored_bags}},
uses AS (
    SELECT *, created_month = min(created_month) OVER (PARTITION BY term) AS is_new
    FROM (
        SELECT doc, strftime(epoch_ms(created), '%Y-%m') AS created_month
        FROM stored WHERE created > 0 AND created < 253402300800000
    )
    LEFT JOIN bags USING (doc)
)
SELECT created_month,
    count(DISTINCT doc) AS issue_count,
    count(DISTINCT term) AS distinct_terms,
    count(DISTINCT term) FILTER (is_new) AS new_terms,
    (sum(new_terms) OVER (ORDER BY created_month))::BIGINT AS vocabulary_size,
    coalesce(sum(occurrences) FILTER (is_new), 0) / sum(occurrences) AS new_share
FROM uses
GROUP BY created_month
