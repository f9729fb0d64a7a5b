"""Synthetic edge-case rows for each table. The malformed XML is intentional."""

from __future__ import annotations

from pigeonhole.functions.records import UNLABELLED
from tests.building import (
    END_OF_CRAWL,
    OWN_PACKAGE,
    comment,
    at_hour,
    issue,
    issue_xml,
    page_xml,
    name_id_pair,
    person,
    response,
    snapshot,
    stack_trace,
)

_TIMESTAMP_2021_MS = 1_620_000_000_000

_ISSUES = [
    issue(-1, project=None, issue_number=None),
    issue(-2, UNLABELLED, project=None, reporter=person("...")),
    issue(-3, "Only empty bags", summary="", description=" \n", reporter=person("-")),
    issue(
        -4,
        subsystem=name_id_pair(None),
        summary="kilo kilos",
        created=_TIMESTAMP_2021_MS,
        votes=-7,
    ),
    issue(
        -5,
        subsystem=name_id_pair(""),
        summary="a\tb\r\nc <&> \x01\ufffe]]>",
        project="a/b c",
    ),
    issue(
        -6,
        subsystem={"name": "Editor", "id": UNLABELLED},
        summary="zzunknown wordsonly",
    ),
    issue(
        -7, subsystem={"name": UNLABELLED, "id": "Editor"}, description="kilo " * 20_000
    ),
    issue(
        -8,
        "Editor ",
        description=f" at ({OWN_PACKAGE})\nattached){OWN_PACKAGE})",
        created=2**63 - 1,
    ),
    issue(
        -9,
        "Édit",
        summary=stack_trace("a"),
        description=stack_trace(*"aabcdef"),
        created=-5,
    ),
    issue(
        -10,
        "Editor",
        description=stack_trace("a") + "\r\n",
        reporter=person("two\nlines"),
    ),
    issue(
        -11, "Editor", issue_number=-10, updated=0, issue_type=name_id_pair("NoType")
    ),
    issue(
        -12,
        "Editor",
        created=_TIMESTAMP_2021_MS,
        assignees=[
            None,
            person(None),
            person(""),
            person("ann"),
            person("ann"),
            person("bo"),
        ],
        comments=[
            None,
            comment(None, None, None, None),
            comment("ann", 'line\nbreak\t"quoted"', _TIMESTAMP_2021_MS),
            comment("bo", stack_trace("gone"), _TIMESTAMP_2021_MS + 1, deleted=True),
        ],
    ),
]

_SNAPSHOTS = [
    snapshot(-1, -10, 0, UNLABELLED, summary="takes the label back"),
    *[snapshot(-2, 1, 5, UNLABELLED, updated=7, description=stack_trace("burst"))] * 3,
    snapshot(-3, 1, 5, "Editor", updated=7),
    snapshot(-4, 1, 5.5, "Brand new", updated=6),
    snapshot(-5, 2, 11, None, description=stack_trace("burst")),
    snapshot(
        -6, 3, 17.001, "Editor", description=stack_trace("burst"), reporter=person("?")
    ),
]

_EDGE_CASE_ISSUE = issue_xml(
    """<field name="summary"><value> one </value><value>t<b>w</b><![CDATA[<o>]]></value></field>
    <field name="summary"><value>ignored</value></field><field><value> </value></field>
    <field name="Subsystem"/><field name="Assignee"/>
    <field name="Assignee"><value fullName="A">a</value><value fullName="B">b</value></field>
    <comment text="raw\nbreak, kept&#10;break" created="+7" deleted="TRUE"/><issue/>""",
    projectShortName="ODD",
    numberInProject="+007",
)
_INVALID_ISSUES = [
    issue_xml(numberInProject=2**31, votes="x"),
    issue_xml(created=" 5"),
    issue_xml(updated="5\n"),
    issue_xml(votes=""),
    issue_xml('<comment created="1" deleted="yes"/><comment deleted="true"/>'),
    issue_xml('<comment created="1"/>'),
]

_RESPONSES = [
    response(
        -1,
        -1,
        0,
        page_xml(_EDGE_CASE_ISSUE, *_INVALID_ISSUES, issue_xml(), _EDGE_CASE_ISSUE),
    ),
    response(-2, -1, 1000, END_OF_CRAWL),
    response(-3, -2, 0, page_xml(issue_xml()) + "<after/>"),
    response(-4, -3, 1000, " "),
    response(-5, -4, 0, ""),
    response(-6, -5, 0, None),
]

_FETCH_BODIES = [
    _EDGE_CASE_ISSUE,
    *_INVALID_ISSUES,
    issue_xml(),
    page_xml(),
    "<issue>",
    "",
    None,
]
_REQUESTED_TICKET_KEYS = [("ODD", -10), ("ODD", None), (None, None), ("odd", -10)]

EDGE_CASE_ROWS = {
    "issues": _ISSUES,
    "issue_updates": _SNAPSHOTS,
    "issue_pages": _RESPONSES,
    "issue_fetches": [
        {
            "fetch_id": -n,
            "project": "ODD",
            "issue_number": n,
            "fetched_at": at_hour(0),
            "body": body,
        }
        for n, body in enumerate(_FETCH_BODIES, start=1)
    ],
    "issue_lookups": [
        {
            "request_id": -n,
            "requested_at": at_hour(0),
            "project": project,
            "issue_number": number,
        }
        for n, (project, number) in [*enumerate(_REQUESTED_TICKET_KEYS, start=1)] * 2
    ],
}
