"""Logistic regression that scores HTML blocks as content or boilerplate.

The model uses content and markup features. Content feature weights are learned from the crawl by
weak supervision: pages with article markup provide the labels. Markup features are excluded from
training, so the learned weights generalize to pages without semantic markup.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    least,
    lit,
    log2,
    posexplode,
    right,
    rint,
    xxhash64,
)

from studytrail.llm import html_blocks
from studytrail.llm.batches import elementwise_udf
from studytrail.llm.corpus import coalesce_empty

# Each feature's contribution to the log-odds that a block is content, before training.
PRIOR_WEIGHTS = {
    "bias": -1.5,
    "doubled_length": 0.9,
    "ends_sentence": 0.8,
    "link_share": -5.0,
    "title": 2.5,
    "heading": 1.0,
    "paragraph": 0.7,
    "in_article": 4.0,
    "outside_article": -6.0,
    "content_name": 1.5,
    "article_header": -4.5,
    "chrome": -18.0,
    "chrome_name": -15.0,
    "form": -15.0,
    "comments": -18.0,
    "hidden": -18.0,
}

_IN_ARTICLE = html_blocks.ARTICLE | html_blocks.MAIN
_SENTENCE_ENDS = ".!?。！？"

# Quantizing features to steps of 1/8 gives under 5,000 distinct combinations at any input size.
_STEPS_PER_UNIT = 8
_FIT_STEPS = 200


def extract_blocks(html_col: str) -> Column:
    """Parse an HTML column into an array of blocks. Null yields an empty array."""
    return elementwise_udf(html_blocks.page_blocks, html_blocks.BLOCKS_TYPE)(
        coalesce_empty(html_col)
    )


def _has_cue(block: Column, cue_mask: int) -> Column:
    return block["cues"].bitwiseAND(cue_mask) != 0


def is_marked_content(block: Column) -> Column:
    """Return whether the block is inside article markup and has no negative cues."""
    negative_cues = ~(_IN_ARTICLE | html_blocks.CONTENT_NAME)
    return _has_cue(block, _IN_ARTICLE) & ~_has_cue(block, negative_cues)


def _content_features(block: Column) -> dict[str, Column]:
    length = F.length(block["text"])
    return {
        "bias": lit(1),
        "doubled_length": least(log2(1 + length / 40), lit(4)),
        "ends_sentence": right(block["text"], lit(1)).isin(*_SENTENCE_ENDS),
        "link_share": least(block["link_chars"] / length, lit(1)),
        "title": block["tag"] == "h1",
        "heading": block["tag"].isin("h2", "h3", "h4", "h5", "h6"),
        "paragraph": block["tag"].isin("blockquote", "p", "pre"),
    }


def _markup_features(block: Column, page_has_article: Column) -> dict[str, Column]:
    return {
        "in_article": _has_cue(block, _IN_ARTICLE),
        "outside_article": page_has_article & ~_has_cue(block, _IN_ARTICLE),
        "content_name": _has_cue(block, html_blocks.CONTENT_NAME),
        "article_header": _has_cue(block, html_blocks.ARTICLE_HEADER),
        "chrome": _has_cue(block, html_blocks.CHROME),
        "chrome_name": _has_cue(block, html_blocks.CHROME_NAME),
        "form": _has_cue(block, html_blocks.FORM),
        "comments": _has_cue(block, html_blocks.COMMENTS),
        "hidden": _has_cue(block, html_blocks.HIDDEN),
    }


@dataclass(frozen=True)
class BlockModel:
    """Feature weights and pairwise penalties for labeling two blocks differently, in log-odds."""

    weights: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)
    adjacency: float = 2.0
    same_parent: float = 0.8

    def log_odds(self, block: Column, page_has_article: Column) -> Column:
        features = _content_features(block) | _markup_features(block, page_has_article)
        return sum(
            self.weights[name] * value.cast("double")
            for name, value in features.items()
        )


def _count_sampled_blocks(pages_df: DataFrame, max_pages: int) -> DataFrame:
    """Count the sampled blocks by quantized content features and `is_content` label."""
    hashed_df = pages_df.select("html", xxhash64("html").alias("lot"))
    cutoff_df = (
        hashed_df.select("lot")
        .distinct()
        .orderBy("lot")
        .limit(max_pages)
        .agg(F.max("lot"))
    )
    block = col("block")
    feature_cols = [
        (rint(value.cast("double") * _STEPS_PER_UNIT) / _STEPS_PER_UNIT).alias(name)
        for name, value in _content_features(block).items()
    ]
    examples_df = (
        hashed_df.filter(col("lot") <= lit(cutoff_df.first()[0]))
        .select("lot", extract_blocks("html").alias("blocks"))
        .filter(exists("blocks", is_marked_content))
        .select("lot", posexplode("blocks").alias("place", "block"))
        .filter(~_has_cue(block, html_blocks.ARTICLE_HEADER))
        .select(
            "lot", "place", *feature_cols, is_marked_content(block).alias("is_content")
        )
        .distinct()
    )
    return examples_df.groupBy(*examples_df.columns[2:]).count()


def fit_block_model(
    pages_df: DataFrame, max_pages: int = 2000, reg_param: float = 0.02
) -> BlockModel:
    """Fit content feature weights on up to `max_pages` distinct pages, by lowest `html` hash.

    Minimizes the mean log loss plus `reg_param` / 2 times the squared distance from the prior
    weights. This L2 penalty keeps the model from overfitting a crawl with few templates and
    classifying all other layouts as boilerplate. Article headers are excluded from training
    because they contain both the title and the byline.

    Duplicate pages count once, and other columns are ignored. Null `html` yields no blocks. The
    prior weights are returned if the input is empty or no sampled page has article markup.
    """
    counts_df = _count_sampled_blocks(pages_df, max_pages)
    feature_names = counts_df.columns[:-2]
    data = np.array(sorted(counts_df.collect()), float)
    if len(data) == 0:
        return BlockModel()
    features = data[:, :-2]
    labels = data[:, -2]
    sample_weights = data[:, -1] / data[:, -1].sum()

    # Newton steps with a fixed upper bound on the Hessian can't overshoot (Böhning, 1992).
    hessian_bound = features.T @ (
        sample_weights[:, None] * features
    ) / 4 + reg_param * np.eye(len(feature_names))
    weights = prior = np.array([PRIOR_WEIGHTS[name] for name in feature_names])
    for _ in range(_FIT_STEPS):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        gradient = features.T @ (sample_weights * errors) + reg_param * (
            weights - prior
        )
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return BlockModel(PRIOR_WEIGHTS | dict(zip(feature_names, weights.tolist())))
