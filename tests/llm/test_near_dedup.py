from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from dealflow.llm import near_dedup
from dealflow.llm.darts import (
    Shingles,
    extract_shingles,
    minhash_signature,
    weighted_jaccard,
)
from dealflow.llm.near_dedup import (
    NearDedupOptions,
    drop_near_duplicates,
    duplicate_classes,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


class SingleBucketLsh(NearDedupOptions):
    """Assigns all texts to one LSH bucket, so the prefix filter has to find nearly all duplicate pairs."""

    def buckets(self, text):
        return [0]


def bag(text):
    words = split_words((text or "").lower())
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def expected_clusters(texts):
    shingle_counts, labels = list(map(bag, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            5 * (shingle_counts[a] & shingle_counts[b]).total()
            >= 4 * (shingle_counts[a] | shingle_counts[b]).total()
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [(doc_id, label, labels.count(label)) for doc_id, label in enumerate(labels)]


def mutate_words(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Near-threshold duplicates, a transitive chain, shared passages, a pair at exactly 0.8 Jaccard, and edge cases."""
    rng, chain = Random(6), [generate_text(1, 100)]
    for _ in range(15):
        chain.append(mutate_words(chain[-1], 2, rng))
    near_duplicates = [
        mutate_words(generate_text(seed, 150), rng.randrange(7), rng)
        for seed in range(2, 8)
        for _ in range(8)
    ]
    overlapping_texts = [
        f"{generate_text(100 + n, n)} {generate_text(8, 80)}" for n in range(5, 35)
    ]
    boundary_texts = [
        generate_text(9, 44),
        generate_text(9, 54),
        generate_text(10, 43),
        generate_text(10, 54),
        "ONE",
        "echo " * 90,
        "echo " * 99,
        "echo " * 20,
    ]
    texts = (
        chain + near_duplicates + overlapping_texts + boundary_texts + EDGE_CASE_TEXTS
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("elements", [1, 7, 3000])
def test_minhash_match_rate_approximates_weighted_jaccard(elements):
    rng = np.random.default_rng(elements)
    hashes = np.sort(rng.integers(2**64, size=elements, dtype=np.uint64))
    left = Shingles(hashes, rng.uniform(0.2, 4, elements))
    right = Shingles(
        hashes[elements // 3 :], rng.uniform(0.2, 4, elements - elements // 3)
    )
    match_rate = (
        minhash_signature(left, 4000) == minhash_signature(right, 4000)
    ).mean()
    assert match_rate == pytest.approx(weighted_jaccard(left, right), abs=0.03)


@pytest.mark.parametrize(
    ("weighting", "expected"),
    [("count", 0.25), ("log", 1 / (1 + np.log(4))), ("binary", 1)],
)
def test_repeated_shingles_use_configured_weighting(weighting, expected):
    single = extract_shingles("a " * 5, 5, weighting)
    repeated = extract_shingles("A " * 8, 5, weighting)
    assert weighted_jaccard(single, repeated) == pytest.approx(expected)


@pytest.mark.parametrize("likeness", [NearDedupOptions(), SingleBucketLsh()])
def test_clusters_match_all_pairs_comparison(spark, texts, likeness):
    assert_same_rows(
        duplicate_classes(make_documents(spark, texts), likeness),
        expected_clusters(texts),
    )


def test_large_groups_need_few_comparisons_per_document(
    spark, as_if_large, monkeypatch
):
    pair_counts = []
    original_verify = near_dedup._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_verified", verify_spy)
    rng = Random(7)
    texts = [generate_text(1, 60)] * 300 + [
        mutate_words(generate_text(2, 200), 1, rng) for _ in range(300)
    ]
    texts += [
        f"{generate_text(100 + n, 25)} {generate_text(3, 100)}" for n in range(300)
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, texts), NearDedupOptions(max_broadcast_rows=0)
    )
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(n,) for n in (0, 300, *range(600, 900))]
    )
    assert sum(pair_counts) < 4 * 600


def test_keeps_one_row_per_cluster_with_duplicate_rows_long_texts_and_null_ids(spark):
    long_text = generate_text(0, 60_000)
    rows = [
        (3, "twice"),
        (3, "twice"),
        (3, "another"),
        (None, long_text),
        (8, long_text + " end"),
        (None, "alone"),
        (9, None),
    ]
    ids, texts = zip(*rows, strict=True)
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, ids), "doc", "node", "buckets", "digest", "keeper"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "doc"),
        [(*rows[n], "my doc") for n in (0, 2, 4, 5, 6)],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
