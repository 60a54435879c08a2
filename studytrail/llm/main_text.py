"""Main text extraction from web pages using minimum-cut block labelling.

A log-linear classifier assigns each block a cost for the boilerplate and content labels, which
become its source and sink capacities. Edges connect each block to the preceding block and to its
previous sibling in the element tree. The minimum cut gives the optimal labelling of the whole page:
a link between two paragraphs is retained, while an isolated sentence inside a menu is dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    col,
    exists,
    expr,
    greatest,
    length,
    lit,
    rint,
    size,
    struct,
    transform,
    zip_with,
)

from studytrail.llm.batches import elementwise_udf
from studytrail.llm.block_classifier import (
    BlockModel,
    extract_blocks,
    is_marked_content,
)
from studytrail.llm.corpus import pack_row
from studytrail.llm.min_cut import source_side
from studytrail.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Quantize capacities to integer tenths of a log-odds unit to keep flow arithmetic exact.
_CAPACITY_SCALE = 10


def _capacity(cost: Column) -> Column:
    return rint(cost * _CAPACITY_SCALE).cast("int")


def _build_graph(blocks: Column, model: BlockModel) -> Column:
    """Compute each block's net source capacity and its edges to earlier blocks.

    A block's two label costs differ by its log-odds, and only that difference affects the cut.
    """
    has_article = exists(blocks, is_marked_content)
    n_blocks = size(blocks)
    return struct(
        zip_with(
            blocks,
            array_repeat(has_article, n_blocks),
            lambda b, a: _capacity(model.log_odds(b, a)),
        ).alias("terminals"),
        transform(
            blocks["hops"],
            lambda hops: _capacity(model.adjacency / greatest(hops, lit(2))),
        ).alias("to_previous"),
        blocks["sibling"].alias("siblings"),
        _capacity(lit(model.same_parent)).alias("to_sibling"),
    )


def _label_blocks(graph: dict) -> list[bool]:
    edges = [
        (node - 1, node, capacity) for node, capacity in enumerate(graph["to_previous"])
    ]
    edges += [
        (sibling, node, graph["to_sibling"])
        for node, sibling in enumerate(graph["siblings"])
    ]
    return source_side(graph["terminals"], (edge for edge in edges if edge[0] >= 0))


def extract_main_text(pages: DataFrame, model: BlockModel | None = None) -> DataFrame:
    """Add or replace `text` (the content blocks of the full `html`) and `n_chars` (its length).

    Blocks are joined by blank lines; a `<br>` is treated as whitespace within its block. Null HTML
    and pages without content produce an empty string. Rows are labelled independently and keep
    their other columns, so null or duplicate ids have no effect and empty input produces empty
    output. If no `model` from `fit_block_model` is given, the prior weights are used.
    """
    label_udf = elementwise_udf(_label_blocks, "array<boolean>")
    content_expr = (
        "zip_with(blocks.text, is_content, (text, keep) -> IF(keep, text, NULL))"
    )
    updated_row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("bigint"))
    )
    return (
        pages.select(pack_row(), extract_blocks("html").alias("blocks"))
        .withColumn(
            "is_content", label_udf(_build_graph(col("blocks"), model or BlockModel()))
        )
        .withColumn("text", array_join(expr(content_expr), "\n\n"))
        .select(updated_row.alias("row"))
        .select("row.*")
    )
