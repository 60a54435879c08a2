"""Run streaming queries that write to stored tables with exactly-once semantics."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from studytrail.operators.joins import broadcast_if_fits
from studytrail.session import session_settings
from studytrail.storage import paths
from studytrail.storage.scratch import materialize
from studytrail.storage.tables import KeyedTable, StoredTable
from studytrail.storage.versions import Version, current_version, publish

# State is never evicted, so use RocksDB to keep it on disk instead of on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = Lock()


def _state_settings(spark: SparkSession) -> dict[str, str]:
    settings = {
        key: spark.conf.get(key, default) for key, default in _STATE_DEFAULTS.items()
    }
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # Cap shuffle partitions: each opens a state store, and hundreds add no benefit in local mode.
        settings[_SHUFFLE_PARTITIONS_KEY] = str(
            min(int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), sc.defaultParallelism)
        )
    return settings


def find_stored_matches(
    table: KeyedTable, batch: DataFrame, on: list[str] | Column
) -> DataFrame:
    """Return the table rows that match the batch. `on` can use the aliases `stored` and `batch`.

    Only partitions covered by the batch are read. Small batches are broadcast to avoid a shuffle.
    """
    if not table.exists():
        return table.read()
    batch = broadcast_if_fits(batch)
    stored = table.read(table.parts_of(batch)).alias("stored")
    return stored.join(batch.alias("batch"), on, "left_semi")


def filter_new_rows(table: StoredTable, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Return batch rows whose keys are not in the table, reading only the matching partitions."""
    if not table.exists():
        return batch
    batch = materialize(batch)
    return batch.join(table.read(table.parts_of(batch)), keys, "left_anti")


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains `table` by calling `apply` on each micro-batch of `updates`.

    Each batch is published as one version under the table's root, alongside the query's
    checkpoint. Restarting a job with the same root resumes from that checkpoint.
    """

    updates: DataFrame
    table: StoredTable | KeyedTable
    apply: Callable[[Version, DataFrame], None]

    def start(self, **trigger_options: object) -> StreamingQuery:
        """Start the streaming query with the given `DataStreamWriter.trigger` options."""
        writer = (
            self.updates.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.table.root}/checkpoint")
            .foreachBatch(self._publish_batch)
            .trigger(**trigger_options)
        )
        # A query copies the session config on start. Lock so it cannot pick up another query's settings.
        with _QUERY_START_LOCK, session_settings(
            self.table.spark, _state_settings(self.table.spark)
        ):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the stored table."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.table.read()

    def _publish_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark, root = self.table.spark, self.table.root
        stream_id = json.loads(paths.read_text(spark, f"{root}/checkpoint/metadata"))[
            "id"
        ]
        last_version = current_version(spark, root)
        if last_version and last_version.details().get("stream_id") != stream_id:
            raise RuntimeError(
                f"the tables under {root} were written with another checkpoint"
            )
        last_batch_id = last_version.details()["batch_id"] if last_version else -1
        if batch_id < last_batch_id:
            raise RuntimeError(f"the checkpoint under {root} is older than its tables")
        if batch_id == last_batch_id:
            # Already published, but Spark stopped before checkpointing it. Replay only to rebuild state.
            batch.write.format("noop").mode("append").save()
            return
        with publish(spark, root, stream_id=stream_id, batch_id=batch_id) as version:
            self.apply(version, batch)
