-- Needs: scores and winners, of one model per doc.
-- Gives: suggestions, the three best labels of each doc.
seconds AS (
    SELECT doc, min(label) AS label
    FROM (
        SELECT * FROM scores JOIN winners USING (doc) WHERE label <> predicted
        QUALIFY score >= max(score) OVER (PARTITION BY doc) - 1e-9
    )
    GROUP BY doc
),
thirds AS (
    SELECT doc, min(label) AS label
    FROM (
        SELECT * FROM scores JOIN winners USING (doc) ANTI JOIN seconds USING (doc, label)
        WHERE label <> predicted
        QUALIFY score >= max(score) OVER (PARTITION BY doc) - 1e-9
    )
    GROUP BY doc
),
suggestions AS (
    SELECT doc, predicted AS label, 1 AS suggestion_rank FROM winners
    UNION ALL SELECT *, 2 FROM seconds
    UNION ALL SELECT *, 3 FROM thirds
)
