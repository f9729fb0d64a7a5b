"""Tests that intermediate results survive executor loss and task retries are idempotent."""

from __future__ import annotations

from pathlib import Path

from pyspark import TaskContext

from pigeonhole.operators.groups import with_row_number
from pigeonhole.operators.staging import materialize
from pigeonhole.sources.files import read_files, write_files
from pigeonhole.sources.workspace import get_dataset


def _fail_first_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after its last batch."""

    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("This failure is made up for the test.")

    return df.mapInArrow(fail_after_last_batch, df.schema)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized = materialize(spark.range(5))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert materialized.count() == 5
    assert Path(get_dataset(spark, None, "things").path).is_relative_to(checkpoint_dir)


def test_retried_tasks_write_each_file_once(spark, configure, workspace):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    files = spark.range(30).selectExpr("id || '.xml' AS name", "string(id) AS body")
    written_files = read_files(
        write_files(_fail_first_attempt(files), workspace), workspace
    )
    assert sorted(written_files.collect()) == sorted(
        (f"{n}.xml", b"%d" % n) for n in range(30)
    )


def test_retried_tasks_produce_contiguous_row_numbers(spark):
    rows = with_row_number(_fail_first_attempt(spark.range(100)), "place").collect()
    assert sorted(row.place for row in rows) == [*range(100)]
