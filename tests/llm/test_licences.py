"""Tests that licence detection ignores formatting differences but rejects modified wording."""

from __future__ import annotations

import hashlib
import textwrap
from collections import Counter

from pigeonhole.llm.known_licences import APACHE_HEADER, BSD_2_CLAUSE, BSD_3_CLAUSE, MIT
from pigeonhole.llm.licences import common_licences, scan_licences
from pigeonhole.operators.joins import BROADCAST_BUDGET_SETTING
from tests.llm.corpus import doc, make_df, edge_case_docs

# The copyright holders are fictional. The last three texts are modified so they do not match.
LICENCE_VARIANTS = [
    ("MIT", f"The MIT License (MIT)\n\nCopyright (c) 2021 Ann Example\n{MIT}"),
    ("MIT", "© Example Ltd\r\n" + MIT.upper().replace("\n", "\r\n").replace('"', "“")),
    ("MIT", MIT.replace("sublicense", "sub-licence").replace(" and ", " & ")),
    ("MIT", "\n".join(MIT.split())),
    ("BSD-2-Clause", f"Copyright <year> <owner>\nAll rights reserved.\n{BSD_2_CLAUSE}"),
    ("BSD-3-Clause", BSD_3_CLAUSE.replace("1.", "*").replace("2.", "(b)")),
    ("BSD-3-Clause", BSD_3_CLAUSE.replace("HOLDER", "OWNER")),
    (
        "Apache-2.0",
        textwrap.indent(f"Copyright 2020 X{APACHE_HEADER}", "// ").replace("p:", "ps:"),
    ),
    (None, APACHE_HEADER.replace("2.0", "1.1")),
    (None, MIT.replace("without restriction", "with restriction")),
    (None, f"{MIT} The Software shall be used on weekdays only."),
]


def test_detects_full_licence_texts(spark):
    docs = make_df(
        spark, [doc(n, text) for n, (_, text) in enumerate(LICENCE_VARIANTS)]
    )
    rows = scan_licences(docs, common_licences(spark)).orderBy("doc_id").collect()
    assert [row.licence for row in rows] == [licence for licence, _ in LICENCE_VARIANTS]


def test_detects_licence_notices_by_line(spark):
    text = "Copyright 2020 X\n\nLICENCED under CC BY-NC 4.0\nNot released under the MIT License.\n"
    docs = make_df(spark, [doc(1, f"{text}All rights reserved.")])
    result = scan_licences(docs, common_licences(spark), by_line=True).select(
        "line", "licence"
    )
    expected = {None: None, 3: "CC-BY-NC-4.0", 5: "LicenseRef-All-Rights-Reserved"}
    assert dict(result.collect()) == expected


def test_handles_edge_cases_when_catalogue_is_too_large_to_broadcast(spark, configure):
    configure(BROADCAST_BUDGET_SETTING, 0)
    custom_licences = [
        ("B", "One!"),
        ("A", "one"),
        ("blank", "..."),
        (None, "no id"),
        ("null", None),
    ]
    catalogue = spark.createDataFrame(custom_licences, "licence string, text string")
    rows = scan_licences(make_df(spark, edge_case_docs()), catalogue).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in edge_case_docs()
    )
    digest = hashlib.sha256(b"one").hexdigest()
    assert [row for row in rows if row.licence] == [(-5, None, digest, "A")]
    assert {row.doc_id for row in rows if row.digest is None} == {-1, -2, -3, None}
