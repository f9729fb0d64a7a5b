"""Versioned storage for job outputs.

Outputs are never overwritten. Each write goes to a new folder, which becomes visible to readers
only once its commit marker exists::

    <workspace>/<dataset>/<version>-<attempt>/<table>/part-*.parquet
    <workspace>/<dataset>/<version>-<attempt>/_COMMITTED

An interrupted job therefore leaves the previous version active, and related tables are committed
atomically. No renames or deletes are needed, so this is also safe on object stores.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pigeonhole.session import new_scratch_path
from pigeonhole.sources import filesystem

MAIN_TABLE = "data"
_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class Version:
    """A dataset version: one folder of Parquet tables that are committed together."""

    spark: SparkSession
    number: int
    path: str

    def write(self, df: DataFrame, table: str = MAIN_TABLE) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        df.write.parquet(f"{self.path}/{table}")
        return self.read(table, df.schema)

    def read(
        self, table: str = MAIN_TABLE, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table. Pass ``schema`` to skip schema inference."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(filesystem.escape_glob(f"{self.path}/{table}"))

    def tag(self, name: str) -> None:
        """Tag an uncommitted version, for example to record its provenance."""
        filesystem.touch(self.spark, f"{self.path}/_{name}")

    def has_tag(self, name: str) -> bool:
        """Return whether the version has the given tag."""
        return filesystem.exists(self.spark, f"{self.path}/_{name}")


@dataclass(frozen=True)
class Dataset:
    """A named job output and its version history."""

    spark: SparkSession
    path: str

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        committed: dict[int, Version] = {}
        for marker in filesystem.glob(self.spark, self.path, f"*-*/{_COMMIT_MARKER}"):
            folder = marker.removesuffix(f"/{_COMMIT_MARKER}")
            number = int(folder.rpartition("/")[2].partition("-")[0])
            committed.setdefault(number, Version(self.spark, number, folder))
        return list(committed.values())

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions())

    def latest(self) -> Version:
        """Return the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing complete is stored in {self.path}")
        return versions[-1]

    @contextmanager
    def new_version(self) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        number = max((version.number + 1 for version in self.versions()), default=0)
        version = Version(
            self.spark, number, f"{self.path}/{number:010d}-{uuid.uuid4().hex[:12]}"
        )
        yield version
        filesystem.touch(self.spark, f"{version.path}/{_COMMIT_MARKER}")

    def publish(self, df: DataFrame, **side_tables: DataFrame) -> DataFrame:
        """Commit ``df`` and any named side tables as a new version; return ``df`` as read back."""
        with self.new_version() as version:
            for name, side_df in side_tables.items():
                version.write(side_df, name)
            return version.write(df)

    def publish_once(self, df: DataFrame) -> DataFrame:
        """Return the stored table, computing and writing ``df`` only if no version is committed."""
        return self.latest().read() if self.exists() else self.publish(df)


def resolve_workspace_folder(spark: SparkSession, workspace: str | None) -> str:
    """Return the workspace path, defaulting to a new scratch path in shared storage."""
    return str(workspace).rstrip("/") if workspace else new_scratch_path(spark)


def get_dataset(
    spark: SparkSession, workspace: str | None, name: str, project: str | None = None
) -> Dataset:
    """Return the named workspace dataset, scoped to ``project`` if one is given."""
    if project is not None:
        escaped = re.sub("[^A-Z0-9]", lambda match: f"-{ord(match[0]):x}-", project)
        name = f"{name}_of_{escaped}"
    return Dataset(spark, f"{resolve_workspace_folder(spark, workspace)}/{name}")
