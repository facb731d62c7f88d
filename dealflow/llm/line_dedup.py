"""Cross-document line deduplication to remove boilerplate such as menus, cookie notices and footers.

Most lines are unique, and shuffling them all would dominate the cost of the job. Instead, a first pass builds
seen-once and seen-twice Bloom filters, and a second pass shuffles only the candidate lines that match the
seen-twice filter. Candidates are counted by their full text, so a false positive never removes a line.

Texts are split on line feeds. Each line is normalized into a key by trimming ASCII whitespace and lowercasing
A-Z. Lines with an empty key are always kept. The input requires an integer `doc_id` and a `text` column. Every
row is a separate document, including duplicates and rows with a null ID. Null or empty text counts as one empty
line, long text is never truncated, and empty input produces empty output. Other columns are passed through,
unless an output column of the same name replaces them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.evaluation import prevent_filter_pushdown
from dealflow.llm.batches import (
    arrow_schema,
    make_scalar_udf,
    broadcast_with_classes,
    split_batch,
)
from dealflow.llm.columns import null_to_empty, pack_row, unpack_row, refresh_char_count
from dealflow.llm.repeat_filter import build_repeat_filter
from dealflow.operators.skew import salted_join
from dealflow.sources.scratch import materialize

_CANDIDATE_SCHEMA = "doc_id bigint, text_hash bigint, key binary, places array<int>"
_MAX_DOC_ID = 2**63 - 1
_BYTES_PER_ENTRY = 200


@dataclass(frozen=True)
class LineDedupOptions:
    """Options for dropping lines whose key appears in at least `min_documents` documents.

    All occurrences are dropped unless `keep_first` is set, which keeps the first one in the document with the
    lowest ID. Null IDs sort last, ties are broken by text hash, and rows that tie on both all keep the line.

    The size limits do not affect the result. The Bloom filter is folded to fit `max_filter_bytes`. Confirmed keys
    are broadcast if they fit in `max_broadcast_bytes`; otherwise the job falls back to a shuffle join.
    """

    min_documents: int = 10
    keep_first: bool = False
    max_filter_bytes: int = 64 << 20
    max_broadcast_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if self.min_documents < 2:
            raise ValueError("a line is shared only if at least two documents have it")


def strip_shared_lines(
    docs: DataFrame, options: LineDedupOptions = LineDedupOptions()
) -> DataFrame:
    """Add `kept_text` (the text without shared lines), `n_lines` (the original line count) and `n_dropped`."""
    keyed_docs = docs.select(
        pack_row(),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID)).alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    candidates = _find_candidate_lines(
        keyed_docs.select("doc_id", "text_hash", "row.text"), options
    )
    shared_keys = materialize(_find_shared_keys(candidates, options))
    estimated_bytes = (
        shared_keys.agg(F.sum(F.octet_length("key") + _BYTES_PER_ENTRY)).first()[0] or 0
    )
    if estimated_bytes <= options.max_broadcast_bytes:
        marked_docs = _mark_by_broadcast(keyed_docs, shared_keys)
    else:
        marked_docs = _mark_by_shuffle_join(
            keyed_docs, materialize(candidates), shared_keys
        )

    split_docs = marked_docs.withColumn(
        "lines", prevent_filter_pushdown(F.split(null_to_empty("row.text"), "\n"))
    )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    return split_docs.select(
        unpack_row(
            docs.columns,
            kept_text=F.concat_ws(
                "\n", F.transform(kept_positions, lambda pos: F.col("lines")[pos])
            ),
            n_lines=F.size("lines").cast("bigint"),
            n_dropped=F.size("dropped").cast("bigint"),
        )
    )


def without_shared_lines(
    docs: DataFrame, options: LineDedupOptions = LineDedupOptions()
) -> DataFrame:
    """Remove shared lines from `text`, preserving all rows and columns. Text may become empty; nulls stay null."""
    deduped = strip_shared_lines(docs.select(pack_row(), "doc_id", "text"), options)
    text = F.when(F.col("text").isNotNull(), F.col("kept_text"))
    return refresh_char_count(deduped.select(unpack_row(docs.columns, text=text)))


def _line_positions_by_key(text: str | None) -> dict[bytes, list[int]]:
    """Map each non-empty key to its line positions. Uses `bytes` so that lowercasing and trimming are ASCII-only."""
    positions_by_key = {}
    for pos, line in enumerate((text or "").encode().lower().split(b"\n")):
        if key := line.strip():
            positions_by_key.setdefault(key, []).append(pos)
    return positions_by_key


def _find_candidate_lines(docs: DataFrame, options: LineDedupOptions) -> DataFrame:
    """Return one row per (document, key) pair whose key may also appear in another document."""
    newline_count = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    total_lines = docs.agg(F.sum(newline_count + 1)).first()[0] or 0
    repeat_filter = build_repeat_filter(
        docs.select("text"),
        lambda row: _line_positions_by_key(row["text"]),
        total_lines,
        options.max_filter_bytes,
    )
    probe = partial(
        _probe_repeat_filter,
        broadcast_with_classes(docs.sparkSession, repeat_filter),
        arrow_schema(_CANDIDATE_SCHEMA),
    )
    return docs.mapInArrow(probe, _CANDIDATE_SCHEMA)


def _probe_repeat_filter(
    twice: Broadcast, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_batch(batch):
            lines = [
                {
                    "doc_id": row["doc_id"],
                    "text_hash": row["text_hash"],
                    "key": key,
                    "places": positions,
                }
                for row in chunk.to_pylist()
                for key, positions in _line_positions_by_key(row["text"]).items()
            ]
            candidate_mask = twice.value.suspects(line["key"] for line in lines)
            yield pa.RecordBatch.from_pylist(
                list(compress(lines, candidate_mask)), schema
            )


def _find_shared_keys(candidates: DataFrame, options: LineDedupOptions) -> DataFrame:
    """Return each shared key and the document that retains it (`keeper`), if any. Hot keys aggregate map-side."""
    first_doc = F.when(
        F.lit(options.keep_first), F.min(F.struct("doc_id", "text_hash"))
    )
    key_counts = candidates.groupBy("key").agg(
        F.count("*").alias("docs"), first_doc.alias("keeper")
    )
    return key_counts.filter(F.col("docs") >= options.min_documents).drop("docs")


def _mark_by_broadcast(keyed_docs: DataFrame, shared_keys: DataFrame) -> DataFrame:
    """Add the `dropped` line positions, broadcasting the shared keys to avoid shuffling the texts."""
    lookup = broadcast_with_classes(
        keyed_docs.sparkSession,
        {
            bytes(key): first_doc and tuple(first_doc)
            for key, first_doc in shared_keys.collect()
        },
    )

    def find_dropped_positions(row: dict) -> list[int]:
        first_doc_by_key = lookup.value
        current_doc = (row["doc_id"], row["text_hash"])
        dropped_positions = []
        for key, positions in _line_positions_by_key(row["text"]).items():
            if key in first_doc_by_key:
                dropped_positions += (
                    positions[1:] if first_doc_by_key[key] == current_doc else positions
                )
        return dropped_positions

    return keyed_docs.withColumn(
        "dropped",
        make_scalar_udf(find_dropped_positions, "array<int>")(
            F.struct("doc_id", "text_hash", "row.text")
        ),
    )


def _mark_by_shuffle_join(
    keyed_docs: DataFrame, candidates: DataFrame, shared_keys: DataFrame
) -> DataFrame:
    """Add the `dropped` line positions using joins. Scales to any number of keys, but shuffles the texts once."""
    is_first_doc = F.col("keeper") == F.struct("doc_id", "text_hash")
    dropped_positions = F.when(
        is_first_doc, F.slice("places", 2, F.size("places"))
    ).otherwise(F.col("places"))
    dropped_by_doc = (
        salted_join(candidates, shared_keys, "key", "inner")
        .select("doc_id", "text_hash", F.explode(dropped_positions).alias("place"))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("place").alias("dropped"))
    )
    joined = salted_join(
        keyed_docs, dropped_by_doc, ["doc_id", "text_hash"], null_safe=True
    )
    return joined.withColumn("dropped", F.coalesce("dropped", F.array()))
