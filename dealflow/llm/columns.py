"""Text column expressions and helpers for passing input columns through an operator."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace only, since Spark's regex whitespace class is not Unicode-aware.
WORD_PATTERN = r"\S+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster built-in `lower` when the text is pure ASCII."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def text_digest(text: Column | str) -> Column:
    """Return the first 16 bytes of the text's SHA-256 digest, treating null as an empty string."""
    return F.unhex(F.substring(F.sha2(null_to_empty(text), 256), 1, 32))


def pack_row() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(field_names: Sequence[str], **extra_cols: Column) -> list[Column]:
    """Return the given fields of `row` plus `extra_cols`, which override fields of the same name."""
    row_cols = [
        extra_cols.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in field_names
    ]
    return row_cols + [col.alias(name) for name, col in extra_cols.items()]


def refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from `text` if the DataFrame has an `n_chars` column."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
