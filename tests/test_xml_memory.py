"""Tests that XML parsing holds only a few documents as Python objects, regardless of batch size."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from pigeonhole.functions import xml_parsing
from tests.building import issue_xml, page_xml


def test_large_page_batch_is_parsed_in_chunks(monkeypatch):
    monkeypatch.setattr(xml_parsing.F, "arrow_udf", _LocalUdfStub)
    # The pages are synthetic test data.
    pages = [
        page_xml(*[issue_xml(summary=f"{n} " * 2000)] * 10) for n in range(100, 300)
    ]
    bodies = pa.array([*pages, None, "<issues>"])
    tracemalloc.start()
    try:
        parsed = xml_parsing.parse_page_elements(bodies)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    first_summaries = [
        page and page[0]["fields"][0]["value"] for page in parsed.to_pylist()
    ]
    assert first_summaries == [*(f"{n} " * 2000 for n in range(100, 300)), None, None]
    assert peak_bytes < bodies.nbytes / 4


class _LocalUdfStub:
    """UDF stub that lets the wrapped function run in the current process."""

    def __init__(self, func, _return_type):
        self.asNondeterministic = lambda: func
