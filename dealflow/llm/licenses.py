"""License detection using an exact set-similarity join (Xiao, Wang, Lin and Yu, WWW 2008).

Texts are split into blocks with 50% overlap, so any template-length passage fits within one block, even across
line breaks. A block matches a template if it contains a given fraction of the template's distinct words.
With words sorted by ascending document frequency, three filters prune candidate pairs without false negatives:

- prefix: a block allowed to miss at most m template words must contain one of the template's m + 1 rarest
- length: the block must have at least as many in-vocabulary words as the template's minimum overlap
- position: both sides must have at least that many words remaining, starting from their first shared word

Only Spark built-in functions are used. Texts are read once and never shuffled, and the templates are broadcast.

Words are sequences of digits, ASCII letters (case-insensitive) and non-ASCII characters. The input requires
`doc_id` and `text`; other columns are ignored regardless of name. Null or empty text has no words or labels, and
long text is never truncated. Duplicate rows and null IDs are preserved, and empty input produces empty output.
"""

import json
import math
import re
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from dealflow.functions.evaluation import prevent_filter_pushdown
from dealflow.llm.columns import ascii_lower, null_to_empty
from dealflow.llm.license_templates import TEMPLATES, Template
from dealflow.sources.scratch import materialize

# List separators individually: the JVM compiles them to a lookup table, whereas it tests ranges sequentially.
_TOKEN_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_MIN_STRIDE = 32
# Limits the broadcast size and the number of word counts collected to the driver to sort the vocabulary.
_MAX_TEMPLATE_WORDS = 100_000

_PREFIX_SCHEMA = "rank int, template int, template_left int, required int"
_TEMPLATE_SCHEMA = "template int, label string, is_name boolean, template_ranks array<int>, key array<string>"


def find_matches(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Return all (block, template) pairs whose `containment` is at least `threshold`.

    Each row also has `doc_id`, `row_id`, `block_start` (a word offset), `template` (an index into `templates`),
    `label`, `is_name` and `key_places` (document-level word offsets of the key's occurrences in the block).
    """
    return _match_templates(_mask_unknown_words(docs, templates), templates, threshold)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Aggregate matches that contain their key phrase into one row per input row, including duplicates and null IDs.

    `labels` is sorted and distinct, and `score` is the highest containment, or 0 if nothing matches. License name
    templates determine `named_labels`, `n_mentions`, `first_mention` and `last_mention`. The last two are
    zero-based word offsets, or null if there are no mentions. `n_words` is the document's word count.
    """
    masked_docs = _mask_unknown_words(docs, templates)
    key_matches = _match_templates(masked_docs, templates, threshold).withColumn(
        "place", F.explode("key_places")
    )
    mention = F.when(F.col("is_name"), F.struct("place", "template", "label"))
    matches_by_row = key_matches.groupBy("row_id").agg(
        F.collect_set(mention).alias("mentions"),
        F.collect_set("label").alias("labels"),
        F.max("containment").alias("score"),
    )
    return masked_docs.join(matches_by_row, "row_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(F.array_size("mentions"), F.lit(0))
        .cast("bigint")
        .alias("n_mentions"),
        F.array_min("mentions.place").cast("bigint").alias("first_mention"),
        F.array_max("mentions.place").cast("bigint").alias("last_mention"),
        F.sort_array(F.coalesce(F.array_distinct("mentions.label"), F.array())).alias(
            "named_labels"
        ),
        F.sort_array(F.coalesce("labels", F.array())).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def block_stride(templates: Sequence[Template]) -> int:
    """Return the stride between consecutive blocks, in words. The block size is twice the stride."""
    return max(_MIN_STRIDE, *(len(_tokens(template.text)) for template in templates))


def _tokens(text: str) -> list[str]:
    return re.findall(_TOKEN_PATTERN, text.encode().lower().decode())


def _build_vocabulary(templates: Sequence[Template]) -> list[str]:
    words = [word for template in templates for word in _tokens(template.text)]
    if not 0 < len(words) <= _MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must have 1 to {_MAX_TEMPLATE_WORDS} words in all"
        )
    if not all(
        _tokens(template.text) and _tokens(template.key) for template in templates
    ):
        raise ValueError("each template needs a word in its text and in its key")
    return sorted(set(words))


def _distinct_vocabulary_words(words_col: str) -> Column:
    return F.array_remove(F.array_distinct(words_col), "")


def _mask_unknown_words(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Materialize the texts with out-of-vocabulary words masked, since those cannot contribute to an overlap."""
    vocab = _build_vocabulary(templates)
    words = F.regexp_extract_all(
        ascii_lower(null_to_empty("text")), F.lit(_TOKEN_PATTERN), 0
    )
    masked_words = F.transform(
        words, lambda word: F.when(word.isin(vocab), word).otherwise("")
    )
    masked_docs = docs.select("doc_id", masked_words.alias("words")).select(
        F.monotonically_increasing_id().alias("row_id"),
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        _distinct_vocabulary_words("words").alias("known"),
        F.concat_ws(" ", "words").alias("outline"),
    )
    return materialize(masked_docs)


def _sort_by_frequency(masked_docs: DataFrame, vocab: list[str]) -> list[str]:
    doc_freqs = dict(
        masked_docs.select(F.explode("known").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocab, key=lambda word: (doc_freqs.get(word, 0), word))


def _index(
    templates: Sequence[Template], sorted_vocab: list[str], threshold: float
) -> tuple[list[tuple], list[tuple]]:
    """Build the rows of the inverted prefix index and the template lookup table. Ranks are one-based."""
    rank_by_word = {word: rank for rank, word in enumerate(sorted_vocab, 1)}
    prefix_rows, template_rows = [], []
    for template_id, template in enumerate(templates):
        ranks = sorted({rank_by_word[word] for word in _tokens(template.text)})
        min_overlap = math.ceil(Fraction(str(threshold)) * len(ranks))
        prefix_rows += [
            (ranks[i], template_id, len(ranks) - i, min_overlap)
            for i in range(len(ranks) - min_overlap + 1)
        ]
        template_rows.append(
            (
                template_id,
                template.label,
                template.key == template.text,
                ranks,
                _tokens(template.key),
            )
        )
    return prefix_rows, template_rows


def _broadcast_literal_table(
    spark: SparkSession, rows: list[tuple], ddl: str
) -> DataFrame:
    """Build a broadcast DataFrame from template-derived rows, embedded as a JSON literal."""
    schema = StructType.fromDDL(ddl)
    literal = F.lit(
        json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    )
    return F.broadcast(
        spark.range(1, numPartitions=1).select(
            F.inline(F.from_json(literal, ArrayType(schema)))
        )
    )


def _build_candidate_blocks(
    masked_docs: DataFrame,
    stride: int,
    sorted_vocab: list[str],
    prefix_words: list[str],
) -> DataFrame:
    """Return the blocks that contain a prefix word, with the sorted ranks of their in-vocabulary words."""

    def has_prefix_word(words_col: str) -> Column:
        return F.exists(words_col, lambda word: word.isin(prefix_words))

    def slice_block(start: Column) -> Column:
        return F.struct(
            start.alias("block_start"),
            F.slice("words", start + 1, 2 * stride).alias("block"),
        )

    block_starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - stride - 1, F.lit(0)), F.lit(stride)
    )
    vocab_col = F.split(F.lit(" ".join(sorted_vocab)), " ")
    ranks = F.transform(
        _distinct_vocabulary_words("block"),
        lambda word: F.array_position(vocab_col, word).cast("int"),
    )
    return (
        masked_docs.filter(has_prefix_word("known"))
        .select(
            "row_id",
            "doc_id",
            prevent_filter_pushdown(F.split("outline", " ")).alias("words"),
        )
        .select("row_id", "doc_id", F.inline(F.transform(block_starts, slice_block)))
        .filter(has_prefix_word("block"))
        .withColumn("ranks", prevent_filter_pushdown(F.sort_array(ranks)))
    )


def _match_templates(
    masked_docs: DataFrame, templates: Sequence[Template], threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark = masked_docs.sparkSession
    sorted_vocab = _sort_by_frequency(masked_docs, _build_vocabulary(templates))
    prefix_rows, template_rows = _index(templates, sorted_vocab, threshold)
    blocks = _build_candidate_blocks(
        masked_docs,
        block_stride(templates),
        sorted_vocab,
        sorted({sorted_vocab[rank - 1] for rank, *_ in prefix_rows}),
    )

    length_filter = F.size("ranks") >= F.col("required")
    position_filter = F.least(F.size("ranks") - F.col("at"), "template_left") >= F.col(
        "required"
    )
    candidates = (
        blocks.select("*", F.posexplode("ranks").alias("at", "rank"))
        .join(_broadcast_literal_table(spark, prefix_rows, _PREFIX_SCHEMA), "rank")
        .filter(length_filter & position_filter)
        .join(
            _broadcast_literal_table(spark, template_rows, _TEMPLATE_SCHEMA), "template"
        )
    )

    # The join emits each pair once per shared prefix word. Keep only the rarest to deduplicate without a shuffle.
    overlap = F.array_intersect("ranks", "template_ranks")
    matches = candidates.filter(
        (F.array_min(overlap) == F.col("rank")) & (F.size(overlap) >= F.col("required"))
    )
    return matches.select(
        "row_id",
        "doc_id",
        "block_start",
        "template",
        "label",
        "is_name",
        (F.size(overlap) / F.size("template_ranks")).alias("containment"),
        F.array_compact(F.transform("block", _key_position)).alias("key_places"),
    )


def _key_position(_word: Column, at: Column) -> Column:
    return F.when(
        F.slice("block", at + 1, F.size("key")) == F.col("key"),
        F.col("block_start") + at,
    )
