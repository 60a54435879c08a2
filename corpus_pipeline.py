"""Five-stage pipeline that turns raw documents into a training mixture.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage is a function of `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and
`sf_dir` contains the `labels` and `benchmark` tables. All stages preserve every input column
regardless of its name, treat null text as empty, accept null and duplicate IDs, and return an empty
result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from studytrail.llm.corpus import read_corpus_table
from studytrail.llm.decontamination import drop_contaminated
from studytrail.llm.line_dedup import drop_repeated_lines
from studytrail.llm.mixing import assign_cyclic_weights, plan_mixture
from studytrail.llm.queries import SOURCE_WEIGHT_CYCLE, toxicity_model
from studytrail.llm.simhash import drop_near_duplicates
from studytrail.llm.toxicity import drop_toxic
from studytrail.session import build_session
from studytrail.storage.scratch import new_scratch_path
from studytrail.storage.versions import current_version, publish


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity of 0.5 or more. Without labels, keep them all."""
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that lose all their words."""
    return drop_repeated_lines(docs, threshold=0.8)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight: one row per copy, numbered by `epoch`."""
    return plan_mixture(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)).take(
        docs
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the `documents` table in `sf_dir`, publishing each result as Parquet.

    If `output_dir` holds an interrupted run over the same tables, completed stages are skipped.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    input_path = sf_dir
    for name, stage in STAGES:
        version = current_version(spark, f"{output_dir}/{name}")
        if version is None or version.details()["made_from"] != input_path:
            with publish(
                spark, f"{output_dir}/{name}", made_from=input_path
            ) as version:
                version.save("documents", stage(spark, docs, sf_dir))
        docs = version.table("documents")
        input_path = version.folder
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean a corpus and mix its sources.")
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for each stage's result")
    args = parser.parse_args()
    mixed_df = run(build_session(), args.tables, args.output)
    print(f"{mixed_df.count():,} rows are in {args.output}/{STAGES[-1][0]}")


if __name__ == "__main__":
    main()
