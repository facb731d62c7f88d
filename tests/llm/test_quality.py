import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from dealflow.llm import jobs, quality
from dealflow.llm.tables import read_corpus_table
from dealflow.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
)

# Synthetic texts, keyed by the comma-separated names of the rules they fail.
TEXTS_BY_FAILURE_REASON = {
    "": generate_text(1, 50),
    "too_short": generate_text(2, 49),
    "repeated_phrases": " ".join([generate_text(3, 20)] * 3),
    "many_symbols": generate_text(4, 60).replace(" ", "# ", 7),
    "repeated_lines": "\n".join(
        line for n in range(30) for line in (generate_text(n, 1), "advertisement")
    ),
    "shouting": generate_text(5, 60).upper(),
    "few_letters": " ".join(str(n * 7919) for n in range(60)),
    "too_short,shouting": "STOP THAT",
}


def expected_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return materialize(
        quality.compute_quality_metrics(
            make_documents(spark, list(TEXTS_BY_FAILURE_REASON.values()))
        )
    )


def test_metrics_match_brute_force_for_edge_case_long_and_duplicate_rows(spark):
    rng = Random(0)
    texts = [
        "".join(rng.choices(["a", "b", "é", "|", " ", " ", "\n"], k=n))
        for n in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000) + " echo" * 100_000,
    ]
    ids = [None if n % 9 == 0 else n % 11 for n in range(len(texts))]
    metrics_df = quality.compute_quality_metrics(
        with_conflicting_columns(make_documents(spark, texts, ids), "words", "n_words")
    )
    assert_same_rows(
        metrics_df.select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        [
            (doc_id, *expected_quality_metrics(text))
            for doc_id, text in zip(ids, texts, strict=True)
        ],
    )


def test_each_rule_rejects_violating_text(ledger):
    verdicts_df = quality.apply_policy(ledger).select(
        "doc_id", "rejected_by", "kept", "policy_version"
    )
    assert_same_rows(
        verdicts_df,
        [(n, rules, not rules, 2) for n, rules in enumerate(TEXTS_BY_FAILURE_REASON)],
    )


def test_repetition_ratio_of_exactly_half_passes(spark):
    texts = [
        f"{generate_text(1, 15)} {generate_text(2, n_unique)} {generate_text(1, 15)}"
        for n_unique in (30, 29)
    ]
    assert_same_rows(
        quality.filter_by_policy(make_documents(spark, texts), quality.MINIMAL).select(
            "doc_id"
        ),
        [(0,)],
    )


def test_ablation_matches_policy_with_rule_removed(ledger):
    def count_retained(rules):
        return (
            ledger.filter(quality.Policy(0, rules).keeps())
            .agg(F.count("*"), F.sum("n_words"))
            .first()
        )

    n_docs, n_words = count_retained(quality.STANDARD.rules)
    ablation = {row.rule: row for row in quality.ablate(ledger).collect()}
    for rule in quality.STANDARD.rules:
        ablated_counts = count_retained(
            tuple(other for other in quality.STANDARD.rules if other != rule)
        )
        assert ablated_counts == (
            n_docs + ablation[rule.name].regained_docs,
            n_words + ablation[rule.name].regained_words,
        )
    assert ablation["shouting"].failing_docs == 2


def test_compares_two_policies_on_same_metrics(ledger):
    comparison_df = quality.compare_policies(
        ledger, quality.MINIMAL, quality.STANDARD
    ).drop("words")
    assert_same_rows(
        comparison_df, [(True, True, 1), (True, False, 4), (False, False, 3)]
    )


def test_missing_rule_or_duplicate_rule_bit_raises(spark):
    stale_metrics_df = materialize(
        quality.compute_quality_metrics(
            make_documents(spark, ["a"]), quality.MINIMAL.rules
        )
    )
    with pytest.raises(Exception, match="lacks a rule of policy 2"):
        quality.apply_policy(stale_metrics_df).collect()
    with pytest.raises(ValueError, match="bit of its own"):
        quality.compute_quality_metrics(
            make_documents(spark, []),
            [quality.TOO_SHORT, quality.Rule(0, "other", "true")],
        )


def test_filter_leaves_retained_rows_unchanged(spark):
    texts = [generate_text(1, 60), generate_text(1, 60), *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [7, 7, *[None] * len(EDGE_CASE_TEXTS)]),
        "entry",
        "failed_rules",
        "lines",
    )
    filtered_df = quality.filter_by_policy(docs)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df, docs.filter("doc_id = 7"))


def test_empty_input_returns_empty_results(spark):
    metrics_df = quality.compute_quality_metrics(make_documents(spark, []))
    assert (
        quality.apply_policy(metrics_df).isEmpty()
        and quality.ablate(metrics_df).isEmpty()
    )


def test_filter_sorts_each_text_once_without_shuffle_or_python_udf(spark, sample_dir):
    plan = get_executed_plan(
        quality.filter_by_policy(read_corpus_table(spark, sample_dir, "documents"))
    )
    assert plan.count("arrays_zip") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_standard_policy_matches_quality_labels(spark, larger_sample_dir, warehouse):
    labels_df = read_corpus_table(spark, larger_sample_dir, "labels")
    verdicts_df = jobs.quality_verdicts(spark, larger_sample_dir, warehouse.root)
    assert warehouse.table("quality_ledger").read().count() == verdicts_df.count()
    assert warehouse.table("quality_ablation").read().count() == len(
        quality.STANDARD.rules
    )
    labeled_df = verdicts_df.filter("n_words >= 50").join(labels_df, "doc_id")
    assert (
        labeled_df.agg(
            F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.99
    )
