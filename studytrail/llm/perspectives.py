"""Chat formatting by perspective rotation, mapping each participant to the assistant role in turn.

A conversation with n speakers produces n training examples. In each, one speaker's turns take the
assistant role and contribute to the loss, while the other speakers appear as named users.
"""

import base64
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrow_udf,
    asc_nulls_last,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    isnull,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from studytrail.functions.counts import row_count
from studytrail.llm.batches import to_list_array
from studytrail.llm.corpus import coalesce_empty
from studytrail.operators.joins import skew_aware_left_join
from studytrail.operators.ordering import number_rows
from studytrail.session import register_pickle_by_value

register_pickle_by_value(__name__)

SYSTEM = "system"

# ChatML special tokens and the GPT-2 style pre-tokenization pattern.
START, END = "<|im_start|>", "<|im_end|>"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in the length of an unbroken run, so long runs are split into chunks.
_MAX_RUN_LENGTH = 2000
_LONG_RUN = re.compile(rf"(\S{{{_MAX_RUN_LENGTH}}}|\s{{{_MAX_RUN_LENGTH}}})")
_VIEWS_AT_ONCE = 256


def _repeat_context_turns(
    numbered: DataFrame, max_turns: int, context_turns: int
) -> DataFrame:
    """Replicate turns into each later `part` that uses them as context."""
    last_part_expr = f"(place - 1 + {context_turns}) DIV {max_turns}"
    preceding_turns = numbered.filter(f"{last_part_expr} > part").withColumn(
        "part", expr(f"explode(sequence(part + 1, {last_part_expr}))")
    )
    is_system = col("speaker") == SYSTEM
    system_position = when(is_system, col("place"))
    part_window = Window.partitionBy("conversation").orderBy("part")
    prior_parts = part_window.rowsBetween(Window.unboundedPreceding, -1)
    system_keys = (
        numbered.groupBy("conversation", "part")
        .agg(
            F.min(system_position).alias("first"), F.max(system_position).alias("last")
        )
        .withColumn(
            "places",
            array(F.min("first").over(prior_parts), F.max("last").over(prior_parts)),
        )
        .selectExpr("conversation", "part", "explode(array_distinct(places)) AS place")
    )
    system_turns = (
        numbered.filter(is_system)
        .drop("part")
        .join(system_keys, ["conversation", "place"])
    )
    return preceding_turns.unionByName(system_turns)


def _split_turns_into_parts(
    conversations: DataFrame, max_turns: int, context_turns: int
) -> DataFrame:
    """Assign each turn to a `part` and add context copies flagged as `repeated`.

    Only conversations longer than `max_turns` need to be sorted.
    """
    turns = conversations.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("bigint").alias("turn"),
        col("role").cast("string").alias("speaker"),
        coalesce_empty("text").alias("content"),
    )
    long_convs = (
        turns.groupBy("conversation")
        .agg(row_count("weight"))
        .filter(f"weight > {max_turns}")
    )
    flagged = skew_aware_left_join(
        turns, long_convs.withColumn("is_long", lit(True)), ["conversation"]
    )
    sort_keys = [asc_nulls_last("turn"), "speaker", xxhash64("content")]
    numbered = number_rows(
        flagged.filter("is_long").distinct(), sort_keys, "place", ["conversation"]
    )
    numbered = numbered.withColumn("part", expr(f"(place - 1) DIV {max_turns}"))
    context = _repeat_context_turns(numbered, max_turns, context_turns)
    return (
        flagged.filter("is_long IS NULL")
        .selectExpr(*turns.columns, "0L AS part", "false AS repeated")
        .union(numbered.selectExpr(*turns.columns, "part", "false AS repeated"))
        .union(context.selectExpr(*turns.columns, "part", "true AS repeated"))
    )


def _build_participant_views(turns: DataFrame) -> DataFrame:
    """Return one row per participant and conversation part, even if they have no turn in it."""
    speakers = turns.groupBy("conversation", "speaker").agg(F.max("part").alias("part"))
    last_parts = speakers.groupBy("conversation").agg(
        F.max("part").alias("last"), row_count("weight")
    )
    participants = speakers.filter(col("speaker") != SYSTEM).drop("part")
    return skew_aware_left_join(participants, last_parts, ["conversation"]).selectExpr(
        "conversation", "speaker AS participant", "explode(sequence(0L, last)) AS part"
    )


def _to_participant_message(turn: Column) -> Column:
    speaker = turn["speaker"]
    role = (
        when(speaker == SYSTEM, SYSTEM)
        .when(speaker == col("participant"), "assistant")
        .otherwise("user")
    )
    name = when(role == "user", speaker)
    return struct(
        role.alias("role"), name.alias("name"), turn["content"].alias("content")
    )


def rotate_perspectives(
    conversations: DataFrame, max_turns: int = 256, context_turns: int = 8
) -> DataFrame:
    """Convert (`conv_id`, `turn`, `role`, `text`) to `conv_id`, `participant`, `part`, `messages`.

    `role` identifies the speaker, and every speaker except "system" is a participant. To bound row
    size, a new `part` starts every `max_turns` turns. Each turn appears in the `messages` of one
    part. Later parts also have a `context` that precedes their messages: the first and the most
    recent earlier system turns, and the `context_turns` preceding turns.

    Turns are ordered by number (nulls last), then by speaker and text hash; duplicate rows count
    once. Null text is treated as empty, a null role is an unnamed user and not a participant, and
    null `conv_id`s form one conversation. Empty input and conversations without participants
    produce no rows. Other columns are ignored.
    """
    turns = _split_turns_into_parts(conversations, max_turns, context_turns)
    sort_keys = [isnull("turn"), "turn", "speaker", xxhash64("content")]
    sortable_turn = struct(*sort_keys, "content", "repeated")
    # Map-side aggregation would not reduce the data size, so shuffle the raw turns.
    parts = (
        turns.repartition("conversation", "part")
        .groupBy("conversation", "part")
        .agg(sort_array(collect_set(sortable_turn)).alias("turns"))
    )
    context = F.filter("turns", lambda turn: turn["repeated"])
    part_turns = F.filter("turns", lambda turn: ~turn["repeated"])
    return parts.join(
        _build_participant_views(turns.filter("NOT repeated")), ["conversation", "part"]
    ).select(
        "conversation.conv_id",
        "participant",
        "part",
        transform(context, _to_participant_message).alias("context"),
        transform(part_turns, _to_participant_message).alias("messages"),
    )


def _escape_markers(text: Column) -> Column:
    """Escape ChatML markers so that input text cannot inject another speaker's turn."""
    escaped = regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1| >")
    return when(text.contains("<|"), escaped).otherwise(text)


def _prepare_message(message: Column, with_loss: bool) -> Column:
    name = concat(lit("name="), regexp_replace(message["name"], r"(?U)\s", "_"))
    return struct(
        _escape_markers(concat_ws(" ", message["role"], name)).alias("header"),
        _escape_markers(message["content"]).alias("content"),
        ((message["role"] == "assistant") & lit(with_loss)).alias("learned"),
    )


def _messages_with_context() -> Column:
    """Concatenate a view's `context` and `messages`.

    Context replies are excluded from the loss because an earlier part already trains on them.
    """
    return concat(
        transform(
            "context", lambda message: _prepare_message(message, with_loss=False)
        ),
        transform(
            "messages", lambda message: _prepare_message(message, with_loss=True)
        ),
    )


def _accumulate_loss_spans(so_far: Column, message: Column) -> Column:
    start = so_far["length"] + len(START) + length(message["header"]) + 1
    end = start + length(message["content"]) + len(END)
    with_span = array_append(
        so_far["spans"], struct(start.alias("start"), end.alias("end"))
    )
    spans = when(message["learned"], with_span).otherwise(so_far["spans"])
    return struct((end + 1).alias("length"), spans.alias("spans"))


def render_chat(views: DataFrame) -> DataFrame:
    """Render `context` and `messages` as ChatML `text`, and add `loss_spans`.

    Each span covers one assistant reply in `messages`, including its end marker. Offsets are
    zero-based code point positions, and `end` is exclusive.
    """
    messages = _messages_with_context()
    rendered_messages = transform(
        messages,
        lambda m: concat(
            lit(START), m["header"], lit("\n"), m["content"], lit(f"{END}\n")
        ),
    )
    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_state = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    return views.withColumns(
        {
            "text": array_join(rendered_messages, ""),
            "loss_spans": aggregate(messages, initial_state, _accumulate_loss_spans)[
                "spans"
            ],
        }
    )


def load_tokenizer(rank_file: str) -> tiktoken.Encoding:
    """Load a byte-level BPE tokenizer from a tiktoken rank file and add ChatML special tokens."""
    lines = Path(rank_file).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    special_tokens = {START: max(ranks.values()) + 1, END: max(ranks.values()) + 2}
    return tiktoken.Encoding(
        "chat",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _tokenize(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    if len(text) < _MAX_RUN_LENGTH:
        return tokenizer.encode_ordinary(text)
    return [
        token
        for chunk in _LONG_RUN.split(text)
        for token in tokenizer.encode_ordinary(chunk)
    ]


def _encode(tokenizer: tiktoken.Encoding, views: pa.ListArray) -> pa.StructArray:
    """Build token ids and loss masks, tokenizing each distinct header and message body once.

    Views of the same conversation are adjacent, so most turns are tokenized once for all views.
    """
    start, end, newline = map(tokenizer.encode_single_token, (START, END, "\n"))
    messages = views.flatten()
    headers, bodies = (
        messages.field(name).dictionary_encode() for name in ("header", "content")
    )
    lookup = [[newline]]
    lookup += [
        [start, *_tokenize(tokenizer, text), newline]
        for text in headers.dictionary.to_pylist()
    ]
    lookup += [
        [*_tokenize(tokenizer, text), end] for text in bodies.dictionary.to_pylist()
    ]

    # Each message consists of three segments from the lookup table: header, body and newline.
    indices = np.zeros((len(messages), 3), np.int64)
    has_loss = np.zeros((len(messages), 3), bool)
    indices[:, 0] = 1 + headers.indices.to_numpy()
    indices[:, 1] = 1 + len(headers.dictionary) + bodies.indices.to_numpy()
    has_loss[:, 1] = messages.field("learned").to_numpy(zero_copy_only=False)
    segments = pa.array(lookup, pa.list_(pa.int32())).take(indices.ravel())
    segment_offsets = segments.offsets.to_numpy()
    view_offsets = views.offsets.to_numpy()
    lengths = np.diff(segment_offsets[3 * (view_offsets - view_offsets[0])])
    mask = np.repeat(has_loss.ravel(), np.diff(segment_offsets))
    return pa.StructArray.from_arrays(
        [to_list_array(segments.flatten(), lengths), to_list_array(mask, lengths)],
        ["input_ids", "loss_mask"],
    )


def with_token_masks(views: DataFrame, tokenizer: tiktoken.Encoding) -> DataFrame:
    """Add `input_ids`, which decode to the rendered text, and a `loss_mask` of the same length.

    Headers and message bodies are tokenized separately, so no token crosses a mask boundary.
    """
    broadcast_tokenizer = views.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(batch: pa.Array) -> pa.Array:
        chunks = (
            batch[i : i + _VIEWS_AT_ONCE]
            for i in range(0, len(batch) or 1, _VIEWS_AT_ONCE)
        )
        return pa.concat_arrays(
            [_encode(broadcast_tokenizer.value, chunk) for chunk in chunks]
        )

    return_type = "struct<input_ids: array<int>, loss_mask: array<boolean>>"
    encode_udf = arrow_udf(encode_batch, return_type).asNondeterministic()
    encoded = views.withColumn("input_ids", encode_udf(_messages_with_context()))
    return encoded.withColumns(
        {
            "input_ids": col("input_ids.input_ids"),
            "loss_mask": col("input_ids.loss_mask"),
        }
    )
