"""Detect identity resolution errors: shared names, mistyped names and colliding or linked IDs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from studytrail.functions.counts import row_count
from studytrail.functions.dates import to_day
from studytrail.functions.names import bare_name, short_id
from studytrail.operators.components import connected_components
from studytrail.operators.identity import (
    normalize_by_bare_name,
    resolve_canonical_ids,
    count_identity_variants,
    most_frequent,
)
from studytrail.operators.joins import skew_aware_left_join
from studytrail.storage.scratch import materialize

_HAS_ID_AND_NAME = "student_id IS NOT NULL AND student_name != ''"


def _normalize_id_and_name(sessions: DataFrame) -> DataFrame:
    return sessions.withColumns({"student_id": short_id(), "student_name": bare_name()})


def _most_frequent_names(variants: DataFrame) -> DataFrame:
    """Return each ID's most frequent name and its session count, with the name count as `weight`."""
    return (
        variants.groupBy("student_id")
        .agg(most_frequent("student_name").alias("main"), row_count("weight"))
        .selectExpr(
            "student_id",
            "main.value AS main_name",
            "main.votes AS main_sessions",
            "weight",
        )
    )


def namesake_candidates(sessions: DataFrame) -> DataFrame:
    """Find short IDs with the same most frequent name, which the name rule merges into one student.

    `shared_days` counts the days on which another of those IDs also had a session under the name,
    which suggests two people rather than one with two IDs.
    """
    variants = materialize(
        _normalize_id_and_name(sessions)
        .groupBy("student_id", "student_name")
        .agg(row_count("sessions"), collect_set(to_day()).alias("days"))
    ).filter(_HAS_ID_AND_NAME)
    main_names = materialize(
        variants.groupBy("student_id")
        .agg(
            expr(
                "min(struct(-sessions AS fewer, student_name, sessions, days)) AS main"
            )
        )
        .select("student_id", "main.student_name", "main.sessions", "main.days")
    )
    ids_per_name = main_names.groupBy("student_name").agg(
        row_count("ids_with_name"), row_count("weight")
    )
    candidates = skew_aware_left_join(
        main_names, ids_per_name.filter("weight > 1"), ["student_name"]
    )
    candidates = candidates.filter("ids_with_name > 1")
    active_days = candidates.selectExpr("* EXCEPT (days)", "explode_outer(days) AS day")
    ids_per_day = active_days.groupBy("student_name", "day").agg(
        row_count("ids_on_day"), row_count("weight")
    )
    return (
        skew_aware_left_join(active_days, ids_per_day, ["student_name", "day"])
        .groupBy("student_id", "student_name", "ids_with_name", "sessions")
        .agg(expr("count_if(ids_on_day > 1) AS shared_days"))
    )


def id_prefix_collisions(sessions: DataFrame) -> DataFrame:
    """Find full IDs that appear to be different people but that the ID rule merges by short ID.

    A full ID is treated as a distinct person if it and a bare name are each other's most frequent
    match. `people` counts such IDs per short ID.
    """
    variants = materialize(
        count_identity_variants(normalize_by_bare_name(sessions))
    ).filter(_HAS_ID_AND_NAME)
    main_names = _most_frequent_names(variants).withColumnRenamed(
        "main_name", "student_name"
    )
    mutual_matches = main_names.join(
        resolve_canonical_ids(variants), ["student_id", "student_name"], "left_semi"
    )
    people = materialize(
        mutual_matches.drop("weight").withColumn("short_id", short_id())
    )
    prefix_counts = people.groupBy("short_id").agg(
        row_count("people"), row_count("weight")
    )
    return (
        skew_aware_left_join(people, prefix_counts.filter("people > 1"), ["short_id"])
        .filter("people > 1")
        .selectExpr(
            "short_id",
            "student_id",
            "student_name",
            "main_sessions AS sessions",
            "people",
        )
    )


def find_mistyped_name_candidates(sessions: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find each short ID's other bare names within edit distance `max_edits` of its main name."""
    variants = materialize(
        count_identity_variants(_normalize_id_and_name(sessions))
    ).filter(_HAS_ID_AND_NAME)
    return (
        skew_aware_left_join(variants, _most_frequent_names(variants), ["student_id"])
        .filter(f"abs(length(student_name) - length(main_name)) <= {max_edits}")
        .selectExpr(
            "student_id",
            "student_name AS variant_name",
            "main_name",
            f"bigint(levenshtein(student_name, main_name, {max_edits})) AS distance",
            "sessions AS variant_sessions",
            "main_sessions",
        )
        .filter("distance > 0")
    )


def _components_by_id(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each `anchor` ID's component and its size, with the ID's node count as `weight`."""
    anchors = (
        nodes.filter("anchor IS NOT NULL")
        .groupBy("anchor")
        .agg(row_count("nodes"), expr("count_if(kind = 'name') AS names"))
        .join(roots.withColumnRenamed("node", "anchor"), "anchor", "left")
        .selectExpr("anchor", "nodes", "names", "coalesce(root, anchor) AS group_id")
    )
    sizes = anchors.groupBy("group_id").agg(
        row_count("group_ids"), expr("sum(names) AS group_names"), row_count("weight")
    )
    return (
        skew_aware_left_join(anchors, sizes, ["group_id"])
        .withColumnRenamed("nodes", "weight")
        .drop("names")
    )


def find_identity_components(sessions: DataFrame) -> DataFrame:
    """Find the connected components of short IDs and bare names linked by sessions.

    Returns one row per ID and per name, with its component's smallest ID, ID count and name count.
    Names only serve to connect IDs, so each is first mapped to its smallest ID, its `anchor`. This
    resolves every student with a single ID before the iteration starts.
    """
    pairs = materialize(
        _normalize_id_and_name(sessions).select("student_id", "student_name").distinct()
    )
    names = (
        pairs.filter("student_name != ''")
        .groupBy("student_name")
        .agg(expr("min(student_id) AS anchor"), row_count("weight"))
    )
    edges = skew_aware_left_join(pairs, names, ["student_name"]).select(
        "student_id", "anchor"
    )
    ids = pairs.select("student_id").dropna().distinct()
    id_nodes = ids.selectExpr(
        "'id' AS kind", "student_id AS node", "student_id AS anchor"
    )
    nodes = materialize(
        id_nodes.union(names.selectExpr("'name'", "student_name", "anchor"))
    )
    components = skew_aware_left_join(
        nodes, _components_by_id(nodes, connected_components(edges)), ["anchor"]
    )
    # A name that never appears with an ID has no anchor and forms a singleton component.
    return components.drop("anchor").fillna({"group_ids": 0, "group_names": 1})
