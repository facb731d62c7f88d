from collections import Counter
from random import Random

import pytest

from dealflow.llm.mixing import MixConfig, mix_documents, plan_mix
from dealflow.session import create_literal_df, settings
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id bigint, text string, source string"
RECIPE = MixConfig((5, 2, 1), volume=1.5, max_epochs=2)


@pytest.fixture(scope="module")
def rows():
    rng = Random(3)
    sources = ["hot"] * 5 + ["B", "a", "", "é", "￿", "🌿", None]
    rows = [
        (n, generate_text(n, rng.randrange(40)), rng.choice(sources))
        for n in range(400)
    ]
    edge_case_rows = [(None, text, "odd") for text in EDGE_CASE_TEXTS]
    return [
        *rows,
        *rows[:20],
        *edge_case_rows,
        (900, generate_text(0, 20_000), "long"),
        (901, None, "wordless"),
    ]


@pytest.mark.parametrize(
    ("recipe", "targets"),
    [
        # With a 615-word budget, "B" and the null source hit the epoch cap first; "a" hits it after redistribution.
        (RECIPE, {"B": 20.0, "a": 200.0, "é": 195.0, None: 200.0}),
        (
            MixConfig({"a": 3, None: 1, "absent": 9}, volume=0.1),
            {"B": 0.0, "a": 30.75, "é": 0.0, None: 10.25},
        ),
        (
            MixConfig((1,), volume=9, max_epochs=1.5),
            {"B": 15.0, "a": 150.0, "é": 300.0, None: 150.0},
        ),
    ],
)
def test_targets_follow_weights_up_to_epoch_cap(spark, recipe, targets):
    source_sizes = {"a": 100, None: 100, "é": 200, "B": 10}
    docs_df = create_literal_df(
        spark,
        [
            (n, generate_text(n, size), source)
            for n, (source, size) in enumerate(source_sizes.items())
        ],
        SCHEMA,
    )
    plan_df = plan_mix(docs_df, recipe).select("source", "target", "taken")
    assert_same_rows(
        plan_df, [(source, target, round(target)) for source, target in targets.items()]
    )


def test_each_source_is_sampled_in_order_up_to_its_exact_word_target(
    spark, rows, as_if_large
):
    plan = plan_mix(create_literal_df(spark, rows, SCHEMA), RECIPE).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (n, len(split_words(text))) for n, text, _ in rows
    )
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in plan))
    for source, target in targets.items():
        source_rows = sorted(
            (row for row in plan if row.source == source),
            key=lambda row: (row.start, row.size),
        )
        epoch = [
            index for index, row in enumerate(source_rows) for _ in range(row.size)
        ]
        expected_counts = Counter((epoch * 2)[: int(target + 0.5)])
        assert [row.taken for row in source_rows] == [
            expected_counts[index] for index in range(len(source_rows))
        ]
        assert {row.source_size for row in source_rows} == {len(epoch)}


def test_plan_depends_on_seed_but_not_on_partitioning(spark, rows):
    docs_df = create_literal_df(spark, rows, SCHEMA)
    plan = plan_mix(docs_df, RECIPE).toArrow()
    with settings(spark, {"spark.sql.shuffle.partitions": 23}):
        assert_same_rows(plan_mix(docs_df.repartition(5), RECIPE), plan)
    with pytest.raises(AssertionError):
        assert_same_rows(plan_mix(docs_df, MixConfig((5, 2, 1), 1.5, 2, seed=1)), plan)


def test_mix_matches_planned_word_counts_and_preserves_columns(spark, rows):
    docs_df = with_conflicting_columns(
        create_literal_df(spark, rows, SCHEMA),
        "size",
        "key",
        "range",
        "epoch",
        "taken",
        "stream",
    )
    mixed_df = mix_documents(docs_df, RECIPE)
    planned_counts = Counter()
    actual_counts = Counter()
    assert mixed_df.columns == docs_df.columns
    for row in plan_mix(docs_df, RECIPE).collect():
        planned_counts[row.doc_id] += row.taken
    texts = {text for _, text, _ in rows}
    truncated_sources = []
    for row in mixed_df.collect():
        actual_counts[row.doc_id] += len(split_words(row.text))
        assert row.taken == "my taken"
        if row.text not in texts:
            assert any(text.startswith(row.text) for text in texts if text)
            truncated_sources.append(row.source)
    assert actual_counts == planned_counts
    assert len(truncated_sources) == len(set(truncated_sources)) > 0


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs_df = create_literal_df(spark, rows, SCHEMA)
    assert mix_documents(docs_df, RECIPE).isEmpty()
    assert_same_rows(
        plan_mix(docs_df, RECIPE).select("target", "taken"), [(0.0, 0)] * len(rows)
    )


@pytest.mark.parametrize("weights", [(), (1, -1), {"a": float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        MixConfig(weights)
