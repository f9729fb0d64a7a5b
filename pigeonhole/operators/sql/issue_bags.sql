-- Needs: docs. Gives: bags, as the classifier makes them.
texts AS (
    {{issue_texts}}
),
{{bags}}
