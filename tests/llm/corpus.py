"""Helpers for building small test corpora. All texts are synthetic, and the edge cases are intentional."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.session import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "two words",
    "a a a a",
    "  outer  and   inner spaces ",
    "Ёж 🌿 İstanbul K 漢字 é\x85\x1c\x00 ends",
    "same\nsame\n same\n\n\nsame\r\nSAME",
    "<s> </s> <unk> <|endoftext|> <0x41> # * $ % & | 12345",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of `num_words` random words that rarely repeat."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def make_documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return create_literal_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in ("row", "odd.name x", *column_names)}
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
