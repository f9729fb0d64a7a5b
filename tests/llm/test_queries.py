"""End-to-end tests of the jobs and the pipeline on sample, edge-case and empty tables."""

from __future__ import annotations

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pigeonhole.llm import queries
from pigeonhole.operators.staging import materialize_as_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_df, edge_case_docs, sample_folder, read_sample_rows

JOBS = [*queries.JOBS, corpus_pipeline.run]


def _write_tables(spark, folder, docs, labels=(), embeddings=()):
    make_df(spark, docs).write.parquet(f"{folder}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{folder}/labels.parquet")
    embeddings_df = make_df(spark, embeddings, "vec_id long, embedding array<float>")
    embeddings_df.write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def docs():
    return {row["doc_id"]: row for row in read_sample_rows("documents")}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a lookup of rows by job and dataset. Jobs run concurrently, as small ones leave cores idle."""
    edge_case_tables = (
        edge_case_docs(),
        [(-5, 1), (None, None)],
        [(doc_id, None) for doc_id, *_ in edge_case_docs()],
    )
    folders = {
        "sample": sample_folder(),
        "odd": _write_tables(spark, tmp_path_factory.mktemp("odd"), *edge_case_tables),
        "empty": _write_tables(spark, tmp_path_factory.mktemp("empty"), []),
    }

    def run_job(job, dataset):
        return job(spark, folders[dataset]).collect()

    with ThreadPoolExecutor(6) as pool:
        futures = {
            case: pool.submit(run_job, *case) for case in product(JOBS[::-1], folders)
        }
    return lambda job, dataset="sample": futures[job, dataset].result()


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(results, job):
    assert results(job, "empty") == []


@pytest.mark.parametrize("job", queries.JOBS)
def test_each_edge_case_row_appears_exactly_once(results, job):
    rows = [row for row in results(job, "odd") if not row.asDict().get("start")]
    assert Counter(row[0] for row in rows) == Counter(
        row[0] for row in edge_case_docs()
    )


def test_pipeline_packs_only_edge_case_rows_with_letters(results):
    packed_ids = {row.doc_id for row in results(corpus_pipeline.run, "odd")}
    assert packed_ids and not packed_ids & {-1, -2, -3, -4}


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.quality_verdicts, queries.QUALITY_VERDICTS_SQL),
        (queries.similar_vector_groups, queries.SIMILAR_VECTOR_GROUPS_SQL),
    ],
    ids=["near_duplicates", "quality", "vectors"],
)
def test_job_matches_reference_sql(results, job, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_folder()}/{name}.parquet").create_view(
                name
            )
        expected = connection.sql(statement).to_arrow_table().to_pylist()
    assert_same_rows([row.asDict() for row in results(job)], expected)


def test_shards_include_text_checksums(results, docs):
    rows = results(queries.balanced_shards)
    expected = {
        doc_id: zlib.crc32(row["text"].encode()) for doc_id, row in docs.items()
    }
    assert {row.doc_id: row.text_crc32 for row in rows} == expected
    assert {row.shard for row in rows} == {*range(16)}


def test_source_mix_meets_targets_within_tolerance(results):
    rows = results(queries.source_mix)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_language_id_accuracy_on_held_out_docs(results, docs):
    held_out = [row for row in results(queries.document_languages) if row.held_out]
    assert {row.doc_id for row in held_out} == {
        n for n in docs if zlib.crc32(b"%d" % n) % 3 == 1
    }
    assert (
        np.mean([row.lang_pred == docs[row.doc_id]["lang"] for row in held_out]) > 0.99
    )


def test_toxicity_recall_and_specificity_on_held_out_docs(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", "sf0.1")
    }
    held_out = (
        queries.toxicity_scores(spark, sample_folder("sf0.1"))
        .filter("held_out")
        .collect()
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in held_out
    )
    assert confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] > 200 * confusion_matrix[0, 1]


def test_pieces_cover_each_document_with_little_padding(results, docs):
    tokenizer = Tokenizer.from_file(
        str(queries.tokenizer_path(queries.PACKING_TOKENIZER))
    )
    encodings = tokenizer.encode_batch([row["text"] for row in docs.values()])
    token_ids = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(docs, encodings)
    }
    rows = sorted(results(queries.packed_pieces))
    covered = Counter()
    for row in rows:
        assert (row.start, row.doc_tokens) == (
            covered[row.doc_id],
            len(token_ids[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
        covered[row.doc_id] += row.length
    assert covered == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert covered.total() > 0.99 * 4096 * len({row.sequence_id for row in rows})


def test_finds_every_mit_licence_notice_line(results, docs):
    notice = "Released under the MIT License."
    lines = [
        (doc_id, enumerate(row["text"].split("\n"), start=1))
        for doc_id, row in docs.items()
    ]
    expected = {
        (doc_id, n)
        for doc_id, numbered in lines
        for n, line in numbered
        if line == notice
    }
    rows = results(queries.licence_findings)
    assert (
        {(row.doc_id, row.line) for row in rows if row.licence == "MIT"}
        == expected
        != set()
    )


def test_each_stage_outputs_expected_rows_and_preserves_columns(spark, results, docs):
    junk_rows = [(-1, None, "en", "a"), (-2, "ыыы щщщ ъъъ", None, "a")]
    rows = [
        (doc_id, row["text"], row["lang"], row["source"])
        for doc_id, row in docs.items()
    ]
    df, ids_by_stage = make_df(spark, rows + junk_rows), {}
    input_rows = set(df.collect())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize_as_table(stage(spark, df, sample_folder()))
        assert set(df.collect()) <= input_rows
        ids_by_stage[name] = Counter(row.doc_id for row in df.collect())

    toxic_ids = {
        row.doc_id for row in results(queries.toxicity_scores) if row.predicted
    }
    assert docs.keys() - ids_by_stage["toxicity"].keys() == toxic_ids != set()
    unknown_lang_ids = (
        ids_by_stage["toxicity"].keys() - ids_by_stage["language_id"].keys()
    )
    assert {-1, -2} <= unknown_lang_ids
    assert all(
        len(set(docs[doc_id]["text"].split())) < 20
        for doc_id in unknown_lang_ids - {-1, -2}
    )
    canonical_ids = {
        row.doc_id for row in results(queries.near_duplicate_groups) if row.kept
    }
    assert (
        canonical_ids - toxic_ids - unknown_lang_ids
        <= ids_by_stage["near_dedup"].keys()
        < ids_by_stage["language_id"].keys()
    )
    assert (
        len({docs[doc_id]["text"] for doc_id in ids_by_stage["near_dedup"]})
        == ids_by_stage["near_dedup"].total()
    )
    assert set(ids_by_stage["mixing"].values()) == {1, 2}
    packed_counts = Counter(
        row.doc_id for row in results(corpus_pipeline.run) if row.start == 0
    )
    assert packed_counts == ids_by_stage["mixing"]
