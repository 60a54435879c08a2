"""Queries that run each corpus operator with production settings on a data directory's full tables.

Queries expressible in SQL have an equivalent DuckDB file of the same name in this package.
"""

import os
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, sha1, size

from studytrail.llm import perspectives, warc_reader
from studytrail.llm.block_classifier import fit_block_model
from studytrail.llm.corpus import in_fold, read_corpus_table
from studytrail.llm.decontamination import find_contamination
from studytrail.llm.exact_dedup import find_exact_duplicates
from studytrail.llm.language_model import score_with_hmm
from studytrail.llm.line_dedup import dedupe_lines
from studytrail.llm.main_text import extract_main_text
from studytrail.llm.mixing import assign_cyclic_weights, plan_mixture
from studytrail.llm.simhash import find_near_duplicate_groups
from studytrail.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from studytrail.llm.warc_writer import PAGE_ID_FIELD, ArchiveLayout, write_archives
from studytrail.storage.scratch import new_scratch_path

SOURCE_WEIGHT_CYCLE = (1, 2, 3)

_TOXICITY_TEST_FOLD = 0
_LANGUAGE_MODEL_TEST_FOLD = 1
_CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"
_SEGMENT_BYTES = 8192


def chat_perspectives(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Format each conversation once per participant, as ChatML text and tokens with a loss mask.

    The tokenizer's `rank_file` defaults to a file in the `TOKENIZER_DIR` directory.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], _CHAT_TOKENIZER)
    views = perspectives.rotate_perspectives(
        read_corpus_table(spark, data_dir, "conversations")
    )
    tokenized = perspectives.with_token_masks(
        views, perspectives.load_tokenizer(rank_file)
    )
    return perspectives.render_chat(tokenized).select(
        "conv_id",
        "participant",
        "part",
        size("messages").alias("n_turns"),
        "text",
        "loss_spans",
        "input_ids",
        "loss_mask",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to a new directory of WARC files, then read back and summarize captures."""
    archives = write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        output or new_scratch_path(spark, "warc"),
        ArchiveLayout(segment_bytes=_SEGMENT_BYTES),
    )
    headers = col("headers")
    captures = warc_reader.read_captures(archives).select(
        "record_id",
        "record_type",
        "refers_to",
        "defect",
        headers[PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
        isnotnull(headers["warc-segment-number"]).alias("segmented"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    resolved = warc_reader.resolve_revisits(
        captures.withColumn("stored_with", col("page_id")),
        ["payload_bytes", "payload_digest", "stored_with"],
    )
    return resolved.distinct().selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "IF(record_type = 'revisit', stored_with, NULL) AS refers_to",
        "segmented",
        "defect",
    )


def toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a toxicity model on `documents` and the `labels` table, holding out 20% for testing."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_toxicity(documents, labels.filter(~in_fold(_TOXICITY_TEST_FOLD)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(documents, toxicity_model(spark, documents, data_dir)).select(
        "doc_id", in_fold(_TOXICITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and its matched items."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component.

    Documents are connected if the Hamming distance between their fingerprints is at most 4.
    """
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "group_size",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 80% of the documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_with_hmm(documents, held_out=in_fold(_LANGUAGE_MODEL_TEST_FOLD))


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy retained among its exact duplicates."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a block classifier trained on the same pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_model(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mixture."""
    documents = read_corpus_table(spark, data_dir, "documents")
    mixture = plan_mixture(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHT_CYCLE)
    )
    return mixture.shares().drop("budget")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word-set Jaccard similarity with any earlier line is at least 0.8."""
    return dedupe_lines(read_corpus_table(spark, data_dir, "documents"))


def equivalent_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the query's equivalent DuckDB SQL over views of the tables, or None if it has none."""
    sql_file = resources.files(__package__) / f"{query.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None
