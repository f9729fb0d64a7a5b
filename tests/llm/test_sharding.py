"""Check shard assignment against prefix sums computed in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest

from pigeonhole.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import doc, make_df, edge_case_docs


@pytest.fixture(autouse=True)
def many_ranges(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)


def test_shards_split_at_evenly_spaced_offsets_in_id_order(spark):
    docs = [doc(n, "é" * (n * 37 % 101)) for n in range(300)]
    sizes = [len(text.encode()) + 1 for _, text, *_ in docs]
    expected, rows_per_shard = [], Counter()
    for n, size in enumerate(sizes):
        shard = int((sum(sizes[:n]) + size / 2) * 7 / sum(sizes))
        expected.append((n, size, shard, rows_per_shard[shard]))
        rows_per_shard[shard] += 1
    result = assign_shards(make_df(spark, docs[::-1]), 7).select(
        "doc_id", "size", "shard", "slot"
    )
    assert sorted(result.collect()) == expected


def test_edge_case_and_duplicate_rows_get_unique_slots_and_keep_columns(spark):
    docs = edge_case_docs() + [doc(5, "the same row " * 50)] * 900
    rows = assign_shards(make_df(spark, docs), 4).collect()
    assert Counter(row[:4] for row in rows) == Counter(docs)
    assert {(row.place, row["a.b"]) for row in rows} == {("extra", "extra")}
    mean_shard_size = sum(row.size for row in rows) / 4
    max_row_size = max(row.size for row in rows)
    for shard in range(4):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == [*range(len(shard_rows))]
        assert (
            abs(sum(row.size for row in shard_rows) - mean_shard_size) <= max_row_size
        )


def test_write_shards_round_trip(spark, tmp_path):
    sharded_df = assign_shards(make_df(spark, [doc(n, "text") for n in range(40)]), 4)
    write_shards(sharded_df, str(tmp_path / "shards"))
    second_shard_df = spark.read.parquet(str(tmp_path / "shards/shard=1")).orderBy(
        "slot"
    )
    assert [row.doc_id for row in second_shard_df.collect()] == [*range(10, 20)]


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(make_df(spark, []), 0)
