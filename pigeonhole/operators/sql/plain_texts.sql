-- Needs: docs. Gives: texts, their summaries and descriptions.
texts AS (
    SELECT doc, 'summary' AS field, summary AS text FROM docs
    UNION ALL
    SELECT doc, 'description', description FROM docs
)
