"""Schema definitions for the typed issue record and the tracker's tables."""

PERSON_TYPE = "struct<short_name:string,full_name:string>"
NAME_ID_TYPE = "struct<name:string,id:string>"
COMMENT_TYPE = (
    f"struct<author:{PERSON_TYPE},text:string,created:bigint,deleted:boolean>"
)

RECORD_TYPES = {
    "project": "string",
    "issue_number": "bigint",
    "summary": "string",
    "description": "string",
    "created": "bigint",
    "updated": "bigint",
    "updater": PERSON_TYPE,
    "reporter": PERSON_TYPE,
    "votes": "int",
    "subsystem": NAME_ID_TYPE,
    "issue_type": NAME_ID_TYPE,
    "priority": NAME_ID_TYPE,
    "issue_state": NAME_ID_TYPE,
    "assignees": f"array<{PERSON_TYPE}>",
    "comments": f"array<{COMMENT_TYPE}>",
}
RECORD_COLUMNS = tuple(RECORD_TYPES)
RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RECORD_TYPES.items()
)

# Composite key that identifies a ticket. Multiple records can share the same key.
TICKET_KEY = ("project", "issue_number")

# Input columns for training and prediction.
MODEL_COLUMNS = ("summary", "description", "reporter", "subsystem")

# Tickets per XML page, which is also the step between page offsets in a crawl.
PAGE_SIZE = 1000

TABLE_SCHEMAS = {
    "issues": f"record_id bigint, {RECORD_SCHEMA}",
    "issue_updates": f"update_id bigint, sent_at timestamp, {RECORD_SCHEMA}",
    "issue_pages": (
        "page_id bigint, crawl_id bigint, project string, page_offset int, "
        "fetched_at timestamp, body string"
    ),
    "issue_fetches": (
        "fetch_id bigint, project string, issue_number bigint, fetched_at timestamp, body string"
    ),
    "issue_lookups": (
        "request_id bigint, requested_at timestamp, project string, issue_number bigint"
    ),
}
