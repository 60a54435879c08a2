import pytest

from studytrail.operators import joins
from studytrail.session import session_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Exercise multiple partitions and Arrow batches, keeping counts low for the small tables."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def nothing_broadcast(monkeypatch):
    """Force the join code paths used for tables that are too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
