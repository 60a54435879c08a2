"""Versioned Parquet tables that support appends and upserts.

Writers pass in the version they are publishing, so changes to multiple tables under one root commit
atomically. Each write also stores a manifest of the folders that now make up the table.
"""

import json
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc,
    isnull,
    lit,
    pmod,
    row_number,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from studytrail.functions import ColumnOrName, as_column
from studytrail.functions.dates import week_start
from studytrail.storage import paths
from studytrail.storage.layout import partition_by_range
from studytrail.storage.versions import Version, published_versions

# Maximum number of change folders that can accumulate before the next write compacts them.
MAX_PENDING_CHANGES = 16


def week_partition(day: ColumnOrName) -> Column:
    """Return a partition expression for date or timestamp lookups: the week's Monday in epoch days."""
    return unix_date(week_start(as_column(day).cast("date")))


def bucket_partition(key: str, num_buckets: int = 32) -> Column:
    """Return a hash-bucket partition expression for tables whose key has no date."""
    return pmod(xxhash64(key), lit(num_buckets))


class _Table:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: str,
        part: Column | None,
    ):
        self.spark = spark
        self.root = root
        self.name = name
        self.schema = StructType.fromDDL(schema)
        self.part = part
        self._listing = f"{name}/folders.json"

    def exists(self) -> bool:
        return self._folders() is not None

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values for the rows in `df`."""
        return {str(part) for (part,) in df.select(self.part).distinct().collect()}

    def _folders(self) -> dict | None:
        versions = published_versions(self.spark, self.root)
        latest = next((version for version in versions if version.has(self.name)), None)
        return latest and json.loads(
            paths.read_text(self.spark, latest.path(self._listing))
        )

    def _record(self, version: Version, manifest: dict) -> None:
        paths.overwrite_text(
            self.spark, version.path(self._listing), json.dumps(manifest)
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            # limit(0) lets the optimizer see that the table is empty and eliminate joins with it.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.root}/{f}" for f in folders]
        )


class StoredTable(_Table):
    """A table consisting of its latest snapshot and the rows appended by later versions.

    The snapshot is partitioned by the `split_by` column. If `part`, an integer expression derived
    from each row, is given, all rows are also partitioned by it so readers can prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: str,
        split_by: str | None = None,
        part: Column | None = None,
    ):
        super().__init__(spark, root, name, schema, part)
        self.split_by = split_by
        self._stored = (
            self.schema
            if part is None
            else StructType.fromDDL(f"{schema}, part string")
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest published version, optionally pruned to `partitions`; empty if none."""
        manifest = self._folders()
        if manifest is None:
            return self._scan([], self.schema)
        snapshot_df = self._load(
            f"{manifest['snapshot']}/{self.name}/snapshot", partitions, self.split_by
        )
        appended = [folder for tier in manifest["appended"] for folder in tier]
        return (
            snapshot_df.union(self._appended(appended, partitions))
            if appended
            else snapshot_df
        )

    def replace(self, version: Version, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and read back the new snapshot."""
        df = self._filed(df)
        if partition_cols := self._levels(self.split_by):
            df = partition_by_range(df, *partition_cols, *self.schema.names)
        return self._load(self._start(version, df), split_by=self.split_by)

    def append(self, version: Version, df: DataFrame) -> None:
        """Append `df`, compacting each full tier into the next to keep the folder count low."""
        manifest = self._folders()
        if manifest is None:
            self._start(version, self._gathered(df))
            return
        tiers = [*manifest["appended"], []]
        folder = self._write(version, "changes", self._gathered(df))
        for level, tier in enumerate(tiers, 1):
            tier.append(folder)
            if len(tier) <= MAX_PENDING_CHANGES:
                break
            folder = self._write(
                version, f"merged{level}", self._gathered(self._appended(tier))
            )
            tier.clear()
        self._record(
            version, {**manifest, "appended": tiers if tiers[-1] else tiers[:-1]}
        )

    def _filed(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.schema.names)
        return df if self.part is None else df.withColumn("part", self.part)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by `part` to avoid every task writing a file to every partition."""
        df = self._filed(df)
        return df if self.part is None else df.hint("rebalance", "part")

    def _start(self, version: Version, df: DataFrame) -> str:
        self._record(version, {"snapshot": version.name, "appended": []})
        return self._write(version, "snapshot", df, self.split_by)

    def _levels(self, split_by: str | None) -> list[str]:
        return [
            name for name in (split_by, None if self.part is None else "part") if name
        ]

    def _write(
        self, version: Version, kind: str, df: DataFrame, split_by: str | None = None
    ) -> str:
        partition_cols = self._levels(split_by)
        df.write.parquet(
            version.path(f"{self.name}/{kind}"), partitionBy=partition_cols or None
        )
        return f"{version.name}/{self.name}/{kind}"

    def _load(
        self,
        folder: str,
        partitions: Collection[str] | None = None,
        split_by: str | None = None,
    ) -> DataFrame:
        version_name, _, name = folder.partition("/")
        df = Version(self.spark, f"{self.root}/{version_name}").load(
            name, self._stored, split_by
        )
        if partitions is not None:
            # Rows written without a `part` value may belong to any partition.
            df = df.filter(col("part").isin(list(partitions)) | isnull("part"))
        return df.select(*self.schema.names)

    def _appended(
        self, folders: Sequence[str], partitions: Collection[str] | None = None
    ) -> DataFrame:
        if self.part is None:
            return self._scan(folders, self.schema)
        return reduce(
            DataFrame.union, [self._load(folder, partitions) for folder in folders]
        )


class KeyedTable(_Table):
    """A merge-on-read table with one row per non-null key; later versions override earlier ones.

    `part` is an integer partition expression derived from the key. An upsert writes only changed
    rows, which are merged on read until compaction. Each partition is compacted independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: str,
        keys: Sequence[str],
        part: Column,
    ):
        super().__init__(spark, root, name, schema, part)
        self.keys = list(keys)
        self._stored = StructType.fromDDL(f"{schema}, removed boolean, version string")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest published version, optionally pruned to `partitions`."""
        entries = (self._folders() or {}).items()
        return self._merge(
            [dirs for part, dirs in entries if partitions is None or part in partitions]
        )

    def upsert(self, version: Version, changes_df: DataFrame) -> None:
        """Insert or update rows by key; an optional `removed` column marks keys to delete."""
        manifest = self._folders() or {}
        for part, folder in self._write(version, "changes", changes_df).items():
            manifest.setdefault(part, []).append(folder)
        to_compact = [
            part
            for part, dirs in manifest.items()
            if len(dirs) > MAX_PENDING_CHANGES + 1
        ]
        if to_compact:
            compacted_df = self._merge([manifest.pop(part) for part in to_compact])
            manifest |= {
                p: [path]
                for p, path in self._write(version, "snapshot", compacted_df).items()
            }
        self._record(version, manifest)

    def _write(self, version: Version, kind: str, df: DataFrame) -> dict[str, str]:
        """Write `df` partitioned by `part` and return a mapping of partition value to folder."""
        removed_expr = "removed" if "removed" in df.columns else "false AS removed"
        versioned_df = df.selectExpr(
            *self.schema.names, removed_expr, f"'{version.name}' AS version"
        )
        name = f"{self.name}/{kind}"
        partitioned_df = versioned_df.withColumn("part", self.part).hint(
            "rebalance", "part"
        )
        partitioned_df.write.partitionBy("part").parquet(version.path(name))
        partition_dirs = paths.glob_descending(
            self.spark, version.path(f"{name}/part=*")
        )
        partitions = [folder.rpartition("=")[2] for folder in partition_dirs]
        return {part: f"{version.name}/{name}/part={part}" for part in partitions}

    def _merge(self, partition_dirs: Sequence[Sequence[str]]) -> DataFrame:
        """Return the current rows by merging each partition's folders, given oldest to newest."""
        df = self._scan([dirs[0] for dirs in partition_dirs], self._stored)
        if change_dirs := [folder for dirs in partition_dirs for folder in dirs[1:]]:
            rank = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc("version"))
            )
            latest_df = (
                self._scan(change_dirs, self._stored)
                .withColumn("age", rank)
                .filter("age = 1")
            )
            df = df.join(latest_df, self.keys, "left_anti").unionByName(
                latest_df.drop("age")
            )
        return df.filter("NOT removed").select(*self.schema.names)
