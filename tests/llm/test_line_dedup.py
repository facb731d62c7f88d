import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from dealflow.llm.line_dedup import (
    LineDedupOptions,
    strip_shared_lines,
    without_shared_lines,
)
from dealflow.llm.repeat_filter import build_repeat_filter
from dealflow.llm.tables import read_corpus_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


def key_of(line):
    return re.sub(
        "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
    )


def expected_deduplicated_rows(texts, options):
    lines_by_doc = [(text or "").split("\n") for text in texts]
    doc_counts = Counter(
        key for lines in lines_by_doc for key in set(map(key_of, lines)) if key
    )
    seen = set()
    rows = []
    for doc_id, lines in enumerate(lines_by_doc):
        retained_lines = []
        for line, key in zip(lines, map(key_of, lines), strict=True):
            if doc_counts[key] < options.min_documents or (
                options.keep_first and key not in seen
            ):
                retained_lines.append(line)
            seen.add(key)
        rows.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return rows


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize(
    "sizes", [{}, {"max_filter_bytes": 1, "max_broadcast_bytes": 0}]
)
def test_dedup_is_exact_regardless_of_filter_and_broadcast_limits(
    spark, as_if_large, keep_first, sizes
):
    rng = Random(2)
    line_pool = [
        *(generate_text(n, 3) for n in range(80)),
        "",
        " ",
        "Menu",
        " MENU\r",
        "menu ",
        "É",
        "é",
    ]
    texts = [
        "\n".join(
            rng.choices(line_pool, range(1, len(line_pool) + 1), k=rng.randrange(8))
        )
        for _ in range(90)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "only here\n" * 5,
        "\n".join(f"{n}\nmenu" for n in range(30_000)),
    ]
    options = LineDedupOptions(4, keep_first, **sizes)
    assert_same_rows(
        strip_shared_lines(make_documents(spark, texts), options).drop("text"),
        expected_deduplicated_rows(texts, options),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_handles_duplicate_rows_null_ids_and_extra_columns(spark, max_broadcast_bytes):
    docs_df = make_documents(
        spark, ["a\nb\na", "a\nb\na", "c\na", None], [5, 5, None, 1]
    )
    docs_df = with_conflicting_columns(
        docs_df.withColumn("n_chars", F.length("text")),
        "lines",
        "dropped",
        "kept_text",
        "text_hash",
    )
    deduplicated_df = without_shared_lines(
        docs_df, LineDedupOptions(3, True, max_broadcast_bytes=max_broadcast_bytes)
    )
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "n_chars", "kept_text"),
        [
            (*row, "my kept_text")
            for row in [(5, "a\nb", 3), (5, "a\nb", 3), (None, "c", 1), (1, None, None)]
        ],
    )


def test_repeat_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(40_000, numPartitions=3).union(
        spark.range(0, 40_000, 20, numPartitions=1)
    )
    repeat_filter = build_repeat_filter(
        df, lambda row: [b"%d" % row["id"]] * (1 + (row["id"] == 1)), 42_000, 1 << 20
    )
    candidate_mask = repeat_filter.suspects(b"%d" % n for n in range(40_000))
    assert candidate_mask[::20].all() and candidate_mask[1]
    assert candidate_mask.sum() < 2000 + 200


def test_texts_are_not_shuffled(spark, sample_dir):
    assert "Exchange" not in get_executed_plan(
        strip_shared_lines(read_corpus_table(spark, sample_dir, "documents"))
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_blank_documents(spark, texts):
    assert_same_rows(
        strip_shared_lines(make_documents(spark, texts)).drop("text"),
        expected_deduplicated_rows(texts, LineDedupOptions()),
    )
