"""Weighted source mixing by hash-based sampling, using only DataFrame functions.

Each source is repeated for as many full epochs as fit in its target, and the remainder is sampled
with a threshold on the document hash. The threshold is found from a histogram of word counts by
source and hash bucket, refining only the bucket that contains it. Sampling is then a filter, and
only the histograms are sorted. The hash is deterministic, so the mixture for a budget is a superset
of the mixture for any smaller budget.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    expr,
    inline,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from studytrail.functions.counts import row_count
from studytrail.llm.corpus import coalesce_empty, pack_row
from studytrail.operators.joins import skew_aware_left_join, broadcast_if_fits
from studytrail.operators.ordering import number_rows
from studytrail.storage.scratch import materialize, spool

_WORD = r"[^\x20\x09-\x0D]+"
_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 12


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _sample_hash(seed: int) -> Column:
    hashed = xxhash64("doc_id", "text", lit(seed))
    return shiftrightunsigned(hashed, 64 - _SAMPLE_HASH_BITS).alias("draw")


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources = documents.select("source").distinct()
    weight = lit(list(map(float, cycle)))[(col("place") - 1) % len(cycle)]
    return number_rows(sources, [asc_nulls_last("source")], "place").select(
        "source", weight.alias("weight")
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Allocate the budget by weight, redistributing excess from sources capped at `max_epochs`."""
    cap = col("source_size") * max_epochs
    weight = col("share")
    words_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = weight * words_per_weight < cap
        remaining_words, uncapped_weight, n_uncapped = sources.agg(
            F.sum("source_size") * budget - F.sum(when(is_uncapped, 0).otherwise(cap)),
            F.sum(when(is_uncapped, weight)),
            count_if(is_uncapped),
        ).first()
        if not uncapped_weight or n_uncapped == prev_n_uncapped:
            return least(weight * words_per_weight, cap)
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_n_uncapped = n_uncapped


def _refine_boundaries(
    candidates: DataFrame, searches: DataFrame, shift: int
) -> DataFrame:
    """Narrow each search to the sub-bucket where the cumulative word count exceeds `wanted`."""
    histogram = candidates.groupBy(
        "origin", shiftright("draw", shift).alias("finer")
    ).agg(
        F.sum("size").alias("size"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("origin", "bucket").orderBy("finer")
    )
    return (
        histogram.withColumn("bucket", shiftright("finer", _BUCKET_BITS))
        .withColumn("before", cumulative_size - col("size"))
        .join(searches, ["origin", "bucket"])
        .filter("before <= wanted AND wanted < before + size")
        .withColumns({"bucket": col("finer"), "wanted": expr("wanted - before")})
        .select(*searches.columns, "size", "low", "high")
    )


def _find_sampling_thresholds(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the hash threshold that samples closest to `wanted` words, per source and budget."""
    candidates = doc_sizes.filter("size > 0").select("origin", "draw", "size")
    searches = quotas.filter("wanted > 0").selectExpr(
        "origin", "0L AS bucket", "budget", "wanted"
    )
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundaries = materialize(_refine_boundaries(candidates, searches, shift))
        if boundaries.filter("low < high").isEmpty():
            break
        searches = boundaries.select(*searches.columns)
        buckets = broadcast_if_fits(searches.select("origin", "bucket"))
        candidates = materialize(
            candidates.withColumn("bucket", shiftright("draw", shift)).join(
                buckets, ["origin", "bucket"], "left_semi"
            )
        )
    return boundaries.selectExpr(
        "origin", "budget", "low + int(2 * wanted > size) AS threshold"
    )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan holding document word counts and per-source quotas for each budget."""

    sized: DataFrame
    quotas: DataFrame
    seed: int

    def _with_copies(self, df: DataFrame) -> DataFrame:
        joined = skew_aware_left_join(df, self.quotas, ["origin"]).selectExpr(
            "*", "inline(quotas)"
        )
        return joined.withColumn("copies", expr("epochs + int(draw < threshold)"))

    def shares(self) -> DataFrame:
        """Return `size`, `copies` and the sampled word count (`taken`) per document and `budget`.

        Each row also has the document's `source`, with its `source_size` and `target` in words.
        """
        return self._with_copies(self.sized).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "origin.source",
            "budget",
        )

    def take(self, documents: DataFrame, budget: float = 1.0) -> DataFrame:
        """Sample for a planned budget, emitting one row per copy with `epoch` added or replaced."""
        with_copies = self._with_copies(
            documents.select(pack_row(), _source_join_key(), _sample_hash(self.seed))
        )
        return (
            with_copies.filter((col("budget") == budget) & (col("copies") > 0))
            .selectExpr("row", "explode(sequence(1, int(copies))) AS epoch")
            .select(col("row").withField("epoch", col("epoch")).alias("row"))
            .select("row.*")
        )


def plan_mixture(
    documents: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of `documents` (`doc_id`, `text`, `source`) by `weights` (`source`, `weight`).

    A budget is a multiple of the corpus word count. Documents are never split and are sampled at
    most `max_epochs` times. Each source's total is within half a document of its target.

    Null text has size 0, and null is a valid source. Sources with no words or no positive weight
    are not sampled, and multiple weights for a source are summed. Null or duplicate ids are
    allowed; duplicate rows are counted separately and sampled together. Other columns are ignored,
    and empty input produces empty output.
    """
    word_count = (
        regexp_count(coalesce_empty("text"), lit(_WORD)).cast("bigint").alias("size")
    )
    doc_sizes = spool(
        documents.select("doc_id", _source_join_key(), word_count, _sample_hash(seed))
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").alias("share"))
    )
    sources = materialize(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), row_count("weight"))
        .join(source_weights, "origin", "left")
        .withColumn("share", expr("coalesce(double(share), 0D)"))
    )

    targets = [
        struct(lit(budget), _allocate_budget(sources, budget, max_epochs))
        for budget in sorted(set(map(float, budgets)))
    ]
    quotas = (
        sources.select("*", inline(array(*targets)).alias("budget", "target"))
        .withColumn("wanted", expr("target % greatest(source_size, 1)"))
        .withColumn(
            "epochs", expr("bigint(rint((target - wanted) / greatest(source_size, 1)))")
        )
    )
    quota_expr = "struct(budget, target, epochs, coalesce(threshold, 0) AS threshold)"
    quotas_by_source = (
        quotas.join(
            _find_sampling_thresholds(doc_sizes, quotas), ["origin", "budget"], "left"
        )
        .groupBy("origin", "source_size", "weight")
        .agg(expr(f"collect_list({quota_expr}) AS quotas"))
    )
    return Mixture(doc_sizes, quotas_by_source, seed)
