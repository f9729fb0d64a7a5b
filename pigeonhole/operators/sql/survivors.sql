-- Needs: records. Gives: survivors, the current version of each ticket.
survivors AS (
    SELECT *, count(record_id) OVER (PARTITION BY project, issue_number) > 0 AS was_stored
    FROM records
    WHERE project IS NOT NULL AND issue_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY project, issue_number
        ORDER BY coalesce(updated, 0) DESC, update_id DESC NULLS LAST, record_id DESC
    ) = 1
)
