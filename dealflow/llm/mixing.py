"""Weighted mixing of data sources with exact word budgets.

Each source's documents are ordered by hash and sampled in that order, over multiple epochs if needed, until the
source's budget is reached. A document's offset within an epoch is a prefix sum of word counts. To distribute a
large source across tasks, the hash space is partitioned into equal ranges. Each range is sorted and summed
independently, then offset by the total of the preceding ranges. The result depends only on the rows and the seed.

The input requires `doc_id`, `text` and `source`. Null or empty text has no words and is never sampled, and long
text is counted in full. A null source is treated like any other source and sorts last. Duplicate rows (which
tie and are therefore adjacent) and rows with a null ID count as separate documents. Empty input produces empty
output. Other columns do not affect the mix, regardless of name.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.columns import pack_row, unpack_row, refresh_char_count, word_count
from dealflow.operators.sequences import OrderedGroups
from dealflow.operators.skew import num_shuffle_partitions
from dealflow.session import create_literal_df
from dealflow.sources.scratch import materialize

_RANGES_PER_PARTITION = 8


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a weighted data mix.

    `weights` is either a mapping from source to weight (0 for omitted sources) or a sequence cycled over the
    sources in name order. The total budget, `volume` times the corpus word count, is split by weight. Each source
    is capped at `max_epochs` times its own word count, and any excess is redistributed to sources below their caps.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in (*weights, self.volume, self.max_epochs)
        ):
            raise ValueError(
                "a recipe needs weights, and its numbers must be finite and not negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute `taken`, the words sampled per document across all epochs. Texts are read once and never shuffled.

    Also returns `doc_id`, `source`, `size` (word count), `start` (word offset within an epoch), and the source's
    `source_size` and `target`. Each source contributes exactly its target, rounded to whole words.
    """
    keyed_docs = materialize(docs.select("doc_id", *_key_columns(config)))
    return _allocate_word_budget(keyed_docs, config).select(
        "doc_id", "stream.source", "size", "start", "source_size", "target", "taken"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document once per epoch in which it is sampled, preserving all columns regardless of name.

    The document that exhausts a source's budget is truncated after the last word that fits.
    """
    sampled = _allocate_word_budget(
        docs.select(pack_row(), *_key_columns(config)), config
    ).filter(F.col("taken") > 0)
    exploded = sampled.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.expr("(taken - 1) DIV size")))
    )
    remaining = F.col("taken") - F.col("epoch") * F.col("size")
    text = F.when(remaining >= F.col("size"), F.col("row.text")).otherwise(
        _first_words(F.col("row.text"), remaining)
    )
    return refresh_char_count(exploded.select(unpack_row(docs.columns, text=text)))


def _key_columns(config: MixConfig) -> list[Column]:
    """Return the source key, word count and sort key columns.

    Wrapping the source in a struct makes it a null-safe join key, so joins and windows can share a partitioning.
    """
    return [
        F.struct(F.col("source").cast("string").alias("source")).alias("stream"),
        word_count("text").alias("size"),
        F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("key"),
    ]


def _first_words(text: Column, num_words: Column) -> Column:
    return F.concat_ws(
        "", F.slice(F.split(text, r"(?<=\S)(?=\s)"), 1, num_words.cast("int"))
    )


def _allocate_word_budget(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    range_bits = (
        _RANGES_PER_PARTITION * num_shuffle_partitions(keyed_docs.sparkSession)
    ).bit_length()
    bucketed_docs = keyed_docs.withColumn("range", F.shiftright("key", 64 - range_bits))
    range_totals = materialize(
        bucketed_docs.groupBy("stream", "range").agg(F.sum("size").alias("range_size"))
    )
    sources = materialize(
        range_totals.groupBy("stream").agg(F.sum("range_size").alias("source_size"))
    )

    def exclusive_prefix_sum(
        size_col: str, partition_cols: list[str], order_col: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(size_col).over(window) - F.col(size_col)

    offsets = range_totals.withColumn(
        "offset", exclusive_prefix_sum("range_size", ["stream"], "range")
    )
    offsets = materialize(
        offsets.join(
            _compute_source_targets(
                _assign_source_weights(sources, config.weights), config
            ),
            "stream",
        )
    )
    doc_offsets = bucketed_docs.withColumn(
        "within", exclusive_prefix_sum("size", ["stream", "range"], "key")
    )
    doc_offsets = doc_offsets.join(offsets, ["stream", "range"]).withColumn(
        "start", F.col("offset") + F.col("within")
    )
    partial_epoch_words = F.least(
        "size", F.greatest(F.col("remainder") - F.col("start"), F.lit(0))
    )
    return doc_offsets.withColumn(
        "taken", F.col("whole_epochs") * F.col("size") + partial_epoch_words
    )


def _assign_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_literal_df(
            sources.sparkSession, rows, "source string, weight double"
        )
        return sources.join(
            weights_df.select(F.struct("source").alias("stream"), "weight"),
            "stream",
            "left",
        ).fillna(0)
    keyed_sources = sources.withColumns(
        {"everything": F.lit(0), "unnamed": F.col("stream.source").isNull()}
    )
    ranked = OrderedGroups(
        keyed_sources, ["everything"], ["unnamed", "stream"]
    ).numbered(keyed_sources, "place")
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("place") - 1) % len(weights)
    ]
    return materialize(ranked.select("stream", "source_size", weight.alias("weight")))


def _compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources cover the budget."""
    cap = F.col("source_size") * float(config.max_epochs)
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= F.col("weight") * scale
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        scale = max(
            scale,
            (config.volume * total_words - config.max_epochs * capped_words)
            / uncapped_weight,
        )
        prev_num_capped = num_capped
    target = F.least(cap, F.col("weight") * scale)
    budgets = sources.withColumns(
        {
            "target": target,
            "budget": F.least(F.round(target).cast("bigint"), F.floor(cap)),
        }
    )
    return budgets.select(
        "stream",
        "source_size",
        "target",
        F.expr("budget DIV greatest(source_size, 1)").alias("whole_epochs"),
        F.expr("budget % greatest(source_size, 1)").alias("remainder"),
    )
