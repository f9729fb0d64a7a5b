-- Needs: snapshots. Gives: latest_snapshots, the newest of each ticket.
latest_snapshots AS (
    SELECT * FROM snapshots
    QUALIFY row_number() OVER (
        PARTITION BY project, issue_number ORDER BY coalesce(updated, 0) DESC, update_id DESC
    ) = 1
)
