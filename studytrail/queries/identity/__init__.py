"""Identity resolution: canonical IDs and names, and errors in name-based and ID-based matching."""

from pyspark.sql import DataFrame, SparkSession

from studytrail.operators import identity, linkage
from studytrail.plans.publishing import publish_unified_ids, publish_unified_names
from studytrail.sources.tables import Tables
from studytrail.storage.scratch import new_scratch_path
from studytrail.storage.versions import publish_table


def canonical_id_by_name(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite sessions with the canonical ID for each normalized name and return the mapping."""
    output = output or new_scratch_path(spark, "unified")
    return publish_unified_ids(Tables(spark, data_dir).sessions, output).table("ids")


def canonical_name_by_id(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite sessions with the canonical name for each short ID and return the mapping."""
    output = output or new_scratch_path(spark, "unified")
    return publish_unified_names(Tables(spark, data_dir).sessions, output).table(
        "names"
    )


def canonical_id_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the effective period ranges of each name's canonical ID, used in report filenames."""
    history = identity.canonical_id_history(Tables(spark, data_dir).sessions)
    return publish_table(
        history, output or new_scratch_path(spark, "history"), "history"
    )


def identity_rule_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain discrepancies between name-based and ID-based student totals."""
    return identity.reconcile_identity_rules(Tables(spark, data_dir).sessions)


def namesake_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs merged by name-based matching that may belong to different students."""
    return linkage.namesake_candidates(Tables(spark, data_dir).sessions)


def id_prefix_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs merged by prefix matching that may belong to different students."""
    return linkage.id_prefix_collisions(Tables(spark, data_dir).sessions)


def mistyped_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely name typos that name-based matching would treat as separate students."""
    return linkage.find_mistyped_name_candidates(Tables(spark, data_dir).sessions)


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of IDs and names linked by shared sessions."""
    return linkage.find_identity_components(Tables(spark, data_dir).sessions)
