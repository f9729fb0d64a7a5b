WITH
{{stored_bags}},
members AS (SELECT doc, fold, label FROM stored WHERE is_labelled),
terms AS (SELECT * FROM members JOIN bags USING (doc))
SELECT k::INT AS fold,
    (SELECT count(*) FROM members AS m WHERE m.fold = k) AS train_issues,
    (SELECT count(*) FROM members AS m WHERE m.fold <> k) AS test_issues,
    (SELECT count(DISTINCT label) FROM members AS m WHERE m.fold = k) AS label_count,
    (SELECT count(DISTINCT term) FROM terms AS t WHERE t.fold = k) AS vocabulary_size,
    (SELECT coalesce(sum(t.occurrences), 0) FROM terms AS t WHERE t.fold = k)::BIGINT
        AS occurrences,
    (SELECT count(DISTINCT (label, term)) FROM terms AS t WHERE t.fold = k) AS label_terms,
    (
        SELECT count(*) FROM members
        WHERE label NOT IN (SELECT label FROM members AS m WHERE m.fold = k)
    ) AS unseen_label_issues
FROM range(11) AS folds(k)
