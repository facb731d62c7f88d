"""Format conversations as training text, with a loss mask, attachments and token counts.

Messages have an integer `conv_id` and `turn`, a `role` and typed `parts`; other columns are ignored. They are
sorted by turn (nulls last), then by role and parts. Duplicate rows are kept as separate turns. A null role or text
is treated as empty, rows with a null ID form one conversation, and empty input produces an empty result.

A conversation usually produces one output row. Very long ones are split at turn boundaries into segments that are
formatted in parallel, so no row or task has to hold the whole conversation. A single turn is never split,
regardless of its length.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.batches import (
    arrow_schema,
    batch_rows,
    iter_rows,
    broadcast_with_classes,
)
from dealflow.llm.chat_parts import Flattener, MediaCosts, Text, typed
from dealflow.llm.chat_template import (
    ASSISTANT,
    BEGIN,
    OTHER_ROLE_MARKERS,
    TURN_MARKERS,
    parse,
    unescape,
)
from dealflow.llm.columns import null_to_empty
from dealflow.llm.token_counts import RankedTokenizer
from dealflow.operators.skew import salted_join
from dealflow.sources.scratch import materialize

_SEGMENT_SCHEMA = (
    "conv_id bigint, segment struct<block: bigint, piece: int>, formatted string, n_turns bigint, n_tokens bigint, "
    "loss_spans array<struct<start: bigint, end: bigint>>, "
    "attachments array<struct<type: string, uri: string, start: bigint, n_tokens: bigint>>"
)
_AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_tokens bigint, n_attachments bigint"
)
_LAST_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatOptions:
    """Formatting options. `loss_on_end` includes the assistant's end marker in the loss, so the model learns to stop.

    A segment spans at most `turns_per_segment` turn numbers, and ends after the turn that reaches `segment_chars`.
    """

    costs: MediaCosts = MediaCosts()
    loss_on_end: bool = False
    turns_per_segment: int = 256
    segment_chars: int = 1 << 20


def with_text_parts(messages: DataFrame) -> DataFrame:
    """Add a `parts` column to text-only messages by wrapping `text` in a single text part."""
    return messages.withColumn(
        "parts",
        F.array(
            F.struct(F.lit("text").alias("type"), null_to_empty("text").alias("text"))
        ),
    )


def format_conversations(
    messages: DataFrame, ranks_path: str, options: ChatOptions = ChatOptions()
) -> DataFrame:
    """Apply the chat template, returning one row per `conv_id` and `segment`. Segments sort in conversation order.

    `formatted` holds the rendered text, `n_turns` its turn count and `n_tokens` its token count after placeholder
    expansion. `loss_spans` cover the assistant's text, and `attachments` describe each placeholder in order.
    Offsets are zero-based and measured in code points. Parts follow `chat_parts.PARTS_TYPE`, but may omit
    unused fields.
    """
    tokenizer = broadcast_with_classes(
        messages.sparkSession, RankedTokenizer(ranks_path)
    )
    schema = arrow_schema(_SEGMENT_SCHEMA)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = _build_segments(iter_rows(batches), tokenizer.value, options)
        return batch_rows(segments, schema, lambda segment: len(segment["formatted"]))

    blocks_df = _prepare_turns(messages, options).repartition("conv_id", "block")
    return blocks_df.sortWithinPartitions(
        "conv_id", "turn", "role", "parts"
    ).mapInArrow(format_partition, _SEGMENT_SCHEMA)


def audit_conversations(segments: DataFrame) -> DataFrame:
    """Parse formatted conversations and return one summary row each, for reconciliation against the source.

    `turns_sha256` hashes role, newline, text, newline for each of the `n_turns` turns. `loss_sha256` hashes the
    unescaped text in the loss spans, and `loss_chars` is its length. `formatted_chars`, `n_tokens` and
    `n_attachments` are totals. SHA-256 cannot be parallelized, so a conversation's segments are streamed
    sequentially through a single task.
    """
    return _audit_within_partitions(
        segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    )


def format_and_audit(
    messages: DataFrame, ranks_path: str, options: ChatOptions = ChatOptions()
) -> DataFrame:
    """Format and audit conversations, with a second shuffle only for those that span multiple blocks."""
    turns_df = _prepare_turns(messages, options)
    flagged_df = turns_df.groupBy("conv_id").agg(
        (F.min("block") < F.max("block")).alias("divided")
    )
    split_ids_df = materialize(flagged_df.filter("divided").select("conv_id"))
    single_block_df, multi_block_df = (
        format_conversations(
            salted_join(turns_df, split_ids_df, "conv_id", how, null_safe=True),
            ranks_path,
            options,
        )
        for how in ("left_anti", "left_semi")
    )
    return _audit_within_partitions(single_block_df).unionByName(
        audit_conversations(multi_block_df)
    )


def _prepare_turns(messages: DataFrame, options: ChatOptions) -> DataFrame:
    return messages.select(
        F.col("conv_id").cast("bigint"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(_LAST_TURN)).alias("turn"),
        null_to_empty("role").alias("role"),
        "parts",
    ).withColumn("block", F.expr(f"turn DIV {options.turns_per_segment}"))


def _audit_within_partitions(sorted_df: DataFrame) -> DataFrame:
    """Audit without a shuffle. Each conversation's segments must be contiguous and ordered within one partition."""
    schema = arrow_schema(_AUDIT_SCHEMA)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(iter_rows(batches), itemgetter("conv_id"))
        return batch_rows(
            (_audit_conversation(*conversation) for conversation in conversations),
            schema,
            lambda _: 0,
        )

    return sorted_df.mapInArrow(audit_partition, _AUDIT_SCHEMA)


def _build_segments(
    turns: Iterator[dict], tokenizer: RankedTokenizer, options: ChatOptions
) -> Iterator[dict]:
    for (conv_id, block), block_turns in groupby(turns, itemgetter("conv_id", "block")):
        for segment_index, first_turn in enumerate(block_turns):
            flattener = Flattener(
                lambda text: len(tokenizer.encode(text)), options.costs
            )
            flattener.mark(BEGIN)
            n_turns = 0
            for turn in chain([first_turn], block_turns):
                _add_turn(
                    flattener, turn["role"], turn["parts"] or [], options.loss_on_end
                )
                n_turns += 1
                if flattener.length >= options.segment_chars:
                    break
            yield {
                "conv_id": conv_id,
                "segment": {"block": block, "piece": segment_index},
                "formatted": flattener.text(),
                "n_turns": n_turns,
                "n_tokens": flattener.n_tokens,
                "loss_spans": flattener.loss_spans,
                "attachments": flattener.attachments,
            }


def _add_turn(
    flattener: Flattener, role: str, parts: list[dict | None], loss_on_end: bool
) -> None:
    if role in TURN_MARKERS:
        start_marker, end_marker = TURN_MARKERS[role]
    else:
        role_marker, start_marker, end_marker = OTHER_ROLE_MARKERS
        flattener.mark(role_marker)
        Text(role).accept(flattener)
    flattener.mark(start_marker, then_in_loss=role == ASSISTANT)
    for part in parts:
        typed(part).accept(flattener)
    flattener.mark(end_marker, in_loss=loss_on_end and role == ASSISTANT)


def _audit_conversation(conv_id: int | None, segments: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "n_attachments"), 0
    )
    for segment in segments:
        formatted = segment["formatted"]
        for role, text in parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in segment["loss_spans"]:
            text = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            totals["loss_chars"] += len(text)
        totals["formatted_chars"] += len(formatted)
        totals["n_tokens"] += segment["n_tokens"]
        totals["n_attachments"] += len(segment["attachments"])
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }
