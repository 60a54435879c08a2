"""Atomic, versioned publishing of job outputs.

Each run writes to a new numbered folder under the job's output root, then writes a commit marker.
Readers use the latest committed version, so a rerun replaces the entire output, incomplete runs
are never visible, and nothing needs to be deleted. Only one job may write to a root at a time.
After each commit, `current.txt` at the root points users and external tools to that version.
"""

import json
import posixpath
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from studytrail.session import run_concurrently
from studytrail.storage import paths

POINTER_FILE = "current.txt"

_COMMIT_MARKER_FILE = "published.json"
_VERSION_DIGITS = 8
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS


@dataclass
class Version:
    """A versioned folder containing the named outputs of a single run."""

    spark: SparkSession
    folder: str
    _saved: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    @property
    def name(self) -> str:
        return posixpath.basename(self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        return paths.exists(self.spark, self.path(name))

    def details(self) -> dict:
        """Return the run metadata stored in the commit marker."""
        return json.loads(paths.read_text(self.spark, self.path(_COMMIT_MARKER_FILE)))

    def save(self, name: str, df: DataFrame, split_by: str | None = None) -> DataFrame:
        """Write a Parquet table, optionally partitioned by `split_by`, and read it back."""
        writer = df.write.partitionBy(split_by) if split_by else df.write
        writer.parquet(self.path(name))
        self._saved[name] = self.load(name, df.schema, split_by)
        return self._saved[name]

    def save_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write multiple named Parquet tables concurrently."""
        run_concurrently(
            self.spark, *[partial(self.save, *entry) for entry in tables.items()]
        )

    def load(
        self, name: str, schema: StructType, split_by: str | None = None
    ) -> DataFrame:
        """Read a table with an explicit schema, which also works for empty tables."""
        df = self.spark.read.schema(schema).parquet(self.path(name))
        # Partition paths encode "" and null identically. Partition columns are never null, so restore "".
        return df.fillna("", [split_by]).select(*schema.names) if split_by else df

    def table(self, name: str) -> DataFrame:
        """Return the named Parquet table from this version."""
        if name in self._saved:
            return self._saved[name]
        return self.spark.read.parquet(self.path(name))


def published_versions(spark: SparkSession, root: str) -> Iterator[Version]:
    """Yield committed versions under `root`, newest first, checking commit markers lazily."""
    for folder in paths.glob_descending(spark, f"{root}/{_VERSION_GLOB}"):
        if paths.exists(spark, f"{folder}/{_COMMIT_MARKER_FILE}"):
            yield Version(spark, folder)


def current_version(spark: SparkSession, root: str) -> Version | None:
    """Return the latest committed version, or None if there is none."""
    return next(published_versions(spark, root), None)


def read_version_metadata(
    spark: SparkSession, versions: Iterable[Version], schema: str
) -> DataFrame:
    """Read the run metadata of the given versions into a DataFrame."""
    return spark.read.schema(schema).json(
        [version.path(_COMMIT_MARKER_FILE) for version in versions]
    )


@contextmanager
def publish(spark: SparkSession, root: str, **details: object) -> Iterator[Version]:
    """Create the next version under `root` and commit it if the block exits without error."""
    latest_folder = next(paths.glob_descending(spark, f"{root}/{_VERSION_GLOB}"), "0")
    next_number = int(latest_folder[-_VERSION_DIGITS:]) + 1
    version = Version(
        spark, paths.qualify_path(spark, f"{root}/v{next_number:0{_VERSION_DIGITS}d}")
    )
    paths.make_folder(spark, version.folder)
    yield version
    paths.write_text(
        spark,
        version.path(_COMMIT_MARKER_FILE),
        json.dumps(details, ensure_ascii=False),
    )
    paths.overwrite_text(spark, f"{root}/{POINTER_FILE}", f"{version.name}\n")


def publish_table(
    df: DataFrame, root: str, name: str, split_by: str | None = None
) -> DataFrame:
    """Publish a DataFrame as a single-table version and read it back."""
    with publish(df.sparkSession, root) as version:
        return version.save(name, df, split_by)
