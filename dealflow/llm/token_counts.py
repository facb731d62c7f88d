"""Count tokens over full texts and attribute them to sections or fields.

Encoding sections separately gives incorrect counts because tokens merge across section boundaries. Instead,
each text is encoded once, its tokens are mapped to character spans, and the sorted spans are matched to the
sorted sections. Matching happens within each row, so tokens are never shuffled. Each token is assigned to
exactly one section.

Null or empty texts have zero tokens, long texts are not truncated, and a null sections array is treated as
empty. Rows are counted independently, including duplicates, and empty input produces empty output. Output
columns overwrite input columns of the same name; all other columns are preserved.
"""

import base64
import re
from collections.abc import Sequence
from itertools import pairwise
from typing import Literal, get_args

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.evaluation import prevent_filter_pushdown
from dealflow.llm.batches import make_scalar_udf, broadcast_with_classes
from dealflow.llm.columns import null_to_empty, pack_row, unpack_row
from dealflow.llm.vocabularies import read_vocabulary

# How to assign a token that spans multiple sections: to the section containing its first character, its last
# character, or most of its characters (ties go to the earliest section).
BoundaryPolicy = Literal["first", "last", "majority"]

# Pre-tokenization regex for byte-level BPE. Possessive quantifiers avoid stack overflows on long runs.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s+"

_LONG_WHITESPACE_THRESHOLD = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{{{_LONG_WHITESPACE_THRESHOLD},}}"
)
_COUNTS_SCHEMA = "struct<n_tokens: bigint, n_crossing: bigint, n_outside: bigint, section_tokens: array<bigint>>"


class RankedTokenizer:
    """Byte-level BPE tokenizer loaded from a `tiktoken` ranks file, with no special tokens."""

    def __init__(self, path: str):
        lines = map(bytes.split, read_vocabulary(path).splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "ranked", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._lengths[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, text: str) -> np.ndarray:
        """Return the token IDs for a text.

        Very long whitespace runs overflow the regex, so the text is pre-split at those runs, at the same
        offsets the regex would use.
        """
        whitespace_runs = (
            _LONG_WHITESPACE_PATTERN.finditer(text)
            if len(text) > _LONG_WHITESPACE_THRESHOLD
            else ()
        )
        split_offsets = [
            0,
            *(run.end() - 1 for run in whitespace_runs if run.end() < len(text)),
            len(text),
        ]
        return np.concatenate(
            [
                self._encoding.encode_to_numpy(text[start:end])
                for start, end in pairwise(split_offsets)
            ]
        )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's first and last character offsets. Tokens that split a character share its offset."""
        byte_lengths = self._lengths[self.encode(text)]
        byte_ends = np.cumsum(byte_lengths)
        if text.isascii():
            return byte_ends - byte_lengths, byte_ends - 1
        byte_to_char = (
            np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80) - 1
        )
        return byte_to_char[byte_ends - byte_lengths], byte_to_char[byte_ends - 1]


def line_lengths(text: Column | str) -> Column:
    """Return the length of each line, including its trailing newline."""
    return _match_lengths(text, r"[^\n]*+\n|[^\n]++")


def sentence_lengths(text: Column | str) -> Column:
    """Return sentence lengths, splitting after the whitespace that follows `.`, `?`, `!` or a newline."""
    return _match_lengths(text, r"(?s).*?(?:[.!?]\s++|\n\s*+)|.++")


def count_section_tokens(
    docs_df: DataFrame,
    sections: Column,
    ranks_path: str,
    boundary_policy: BoundaryPolicy = "majority",
) -> DataFrame:
    """Count the tokens in `text`, given the character lengths of its consecutive `sections`.

    Adds `n_tokens`, the arrays `section_chars` and `section_tokens`, `n_outside` (tokens after the last section)
    and `n_crossing` (tokens assigned by `boundary_policy`). Null or negative lengths are treated as 0.
    """
    if boundary_policy not in get_args(BoundaryPolicy):
        raise ValueError(
            f"the rule for crossing tokens must be one of {get_args(BoundaryPolicy)}"
        )
    tokenizer = broadcast_with_classes(
        docs_df.sparkSession, RankedTokenizer(ranks_path)
    )

    def count_tokens(row: dict) -> dict:
        return _assign_tokens_to_sections(
            *tokenizer.value.spans(row["text"]), row["sections"], boundary_policy
        )

    lengths = F.transform(
        F.coalesce(sections, F.array()),
        lambda length: F.greatest(length.cast("bigint"), F.lit(0)),
    )
    counts = make_scalar_udf(count_tokens, _COUNTS_SCHEMA)(
        F.struct(null_to_empty("row.text").alias("text"), "sections")
    )
    counts_df = docs_df.select(
        pack_row(), prevent_filter_pushdown(lengths).alias("sections")
    ).withColumn("counts", counts)
    count_cols = {
        name: F.col("counts")[name]
        for name in counts_df.schema["counts"].dataType.names
    }
    return counts_df.select(
        unpack_row(docs_df.columns, **count_cols, section_chars=F.col("sections"))
    )


def count_field_tokens(
    df: DataFrame,
    fields: Sequence[str],
    ranks_path: str,
    separator: str = "\n",
    boundary_policy: BoundaryPolicy = "majority",
) -> DataFrame:
    """Count the tokens in the concatenated fields, adding `n_tokens` and the `field_tokens` map.

    Each separator is attributed to the preceding field. Null fields are treated as empty strings.
    """
    texts = [null_to_empty(F.col(field).cast("string")) for field in fields]
    parts = [F.concat(text, F.lit(separator)) for text in texts[:-1]] + texts[-1:]
    text_df = df.select(
        pack_row(),
        F.concat(*parts).alias("text"),
        F.array(*map(F.length, parts)).alias("lengths"),
    )
    counts_df = count_section_tokens(
        text_df, F.col("lengths"), ranks_path, boundary_policy
    )
    field_tokens = F.map_from_arrays(F.lit(list(fields)), "section_tokens")
    return counts_df.select(
        unpack_row(df.columns, n_tokens=F.col("n_tokens"), field_tokens=field_tokens)
    )


def _match_lengths(text: Column | str, pattern: str) -> Column:
    return F.transform(
        F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0),
        lambda match: F.length(match),
    )


def _assign_tokens_to_sections(
    first_offsets: np.ndarray,
    last_offsets: np.ndarray,
    lengths: list[int],
    boundary_policy: BoundaryPolicy,
) -> dict:
    """Assign token spans to sections and count them, using an extra section for any remaining text."""
    boundaries = np.append(np.cumsum([0, *lengths]), np.iinfo(np.int64).max)
    first_section, last_section = (
        np.searchsorted(boundaries, offsets, side="right") - 1
        for offsets in (first_offsets, last_offsets)
    )
    crossing_idx = np.flatnonzero(first_section != last_section)
    assignments = last_section if boundary_policy == "last" else first_section.copy()
    if boundary_policy == "majority":
        max_overlap = np.zeros(len(crossing_idx), np.int64)
        for step in range((last_section - first_section).max(initial=0) + 1):
            section = np.minimum(
                first_section[crossing_idx] + step, last_section[crossing_idx]
            )
            overlap = np.minimum(
                last_offsets[crossing_idx] + 1, boundaries[section + 1]
            )
            overlap -= np.maximum(first_offsets[crossing_idx], boundaries[section])
            assignments[crossing_idx] = np.where(
                overlap > max_overlap, section, assignments[crossing_idx]
            )
            max_overlap = np.maximum(max_overlap, overlap)
    counts = np.bincount(assignments, minlength=len(lengths) + 1)
    return {
        "n_tokens": len(assignments),
        "n_crossing": len(crossing_idx),
        "n_outside": counts[-1],
        "section_tokens": counts[:-1],
    }
