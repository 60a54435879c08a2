"""Test the code paths for large or skewed data by forcing them on small inputs."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc_nulls_last, expr, spark_partition_id

from studytrail.operators import components, joins
from studytrail.operators.cleaning import drop_excluded
from studytrail.operators.ordering import number_rows, row_numbers_to_ranks
from studytrail.session import session_settings
from studytrail.storage.scratch import CHECKPOINT_SETTING, new_scratch_path
from studytrail.storage.task_files import write_files
from tests.support import (
    assert_same_rows,
    excluded,
    make_df,
    collect_sorted,
)

CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def make_skewed_names_df(spark):
    """Return 30,000 rows where a third have a null name and a third share one hot key."""
    name_expr = (
        "CASE id % 3 WHEN 0 THEN 'shared' WHEN 1 THEN string(id) END AS student_name"
    )
    return spark.range(0, 30_000, 1, 64).selectExpr("id", name_expr)


@pytest.mark.usefixtures("nothing_is_small")
def test_large_lookup_join_avoids_skew_on_hot_and_null_keys(spark):
    skewed_df = make_skewed_names_df(spark)
    lookup_df = skewed_df.groupBy("student_name").agg(
        count("*").alias("weight"), F.max("id").alias("last")
    )
    joined_df = joins.skew_aware_left_join(
        skewed_df, lookup_df, ["student_name"]
    ).withColumn("task", spark_partition_id())
    expected_df = skewed_df.join(lookup_df, "student_name", "left").select(
        "id", "student_name", "last"
    )
    assert_same_rows(joined_df.drop("task").collect(), expected_df.collect())
    assert "SortMergeJoin" in executed_plan(joined_df)
    assert max(Counter(row.task for row in joined_df.collect()).values()) < 7_000


@pytest.mark.usefixtures("nothing_is_small")
def test_large_exclusion_list_avoids_skew_on_hot_and_null_names(spark):
    excluded_df = excluded(spark, None, "nobody", "1", "1", "4")
    filtered_df = drop_excluded(make_skewed_names_df(spark), excluded_df).select(
        "id", spark_partition_id()
    )
    ids, partition_ids = zip(*collect_sorted(filtered_df))
    assert ids == (0, 2, 3, *range(5, 30_000))
    assert max(Counter(partition_ids).values()) < 7_000


@pytest.mark.usefixtures("nothing_is_small")
def test_row_numbers_and_ranks_are_global_across_partitions(spark):
    df = make_skewed_names_df(spark).withColumn("half", expr("id % 2"))
    numbered_df = number_rows(df, ["id"], "number", ["half"])
    assert numbered_df.filter("number = id DIV 2 + 1").count() == 30_000

    by_name_df = number_rows(df, [desc_nulls_last("student_name"), "id"], "rank")
    rank_counts = Counter(
        row.rank
        for row in row_numbers_to_ranks(by_name_df, "rank", ["student_name"]).collect()
    )
    assert rank_counts == {
        1: 10_000,
        **dict.fromkeys(range(10_001, 20_001), 1),
        20_001: 10_000,
    }


def union_find(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node


@pytest.mark.parametrize("links_per_batch", ["1", "300"])
def test_connected_components_converges_quickly_on_long_chain(
    spark, monkeypatch, links_per_batch
):
    rng = random.Random(5)
    iterations = []
    original_large_star = components._large_star
    chain = rng.sample(range(2000), 2000)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randrange(2000, 3000), rng.randrange(2000, 3000)) for _ in range(600)),
    ]
    monkeypatch.setattr(
        components,
        "_large_star",
        lambda edges_df: iterations.append(1) or original_large_star(edges_df),
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch}
    ):
        components_df = components.connected_components(
            make_df(spark, "a bigint, b bigint", edges)
        )
    roots = {
        node: min(component)
        for node, component in union_find(range(3000), edges).items()
    }
    assert dict(components_df.collect()) == {
        node: root for node, root in roots.items() if node != root
    }
    assert 2 <= len(iterations) <= 12


def test_failed_task_leaves_no_partial_file_and_retry_writes_all_files(tmp_path):
    chunks = [("a.csv", b"whole"), ("b.csv", b"first half, "), (None, b"second half")]
    batches = [
        pa.record_batch({"file_path": pa.array([path], "string"), "content": [content]})
        for path, content in chunks
    ]

    def iter_batches_then_fail():
        yield from batches[:2]
        raise ConnectionError

    def read_committed_files():
        return {path.name: path.read_bytes() for path in tmp_path.glob("*.csv")}

    with pytest.raises(ConnectionError):
        list(write_files(f"file:{tmp_path}", iter_batches_then_fail()))
    assert read_committed_files() == {"a.csv": b"whole"}
    list(write_files(f"file:{tmp_path}", iter(batches)))
    assert read_committed_files() == {
        "a.csv": b"whole",
        "b.csv": b"first half, second half",
    }


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "a").startswith(spark.conf.get(CHECKPOINT_SETTING))
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")
