import re
from fractions import Fraction
from random import Random

import pytest

from dealflow.llm import jobs
from dealflow.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES, Template
from dealflow.llm.licenses import block_stride, find_matches, scan_licenses
from dealflow.llm.tables import read_corpus_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


def tokens(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def expected_mentions(text):
    words = tokens(text)
    phrases = [(template.label, tokens(template.text)) for template in NAME_TEMPLATES]
    matches = [
        (pos, label)
        for label, phrase in phrases
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "1"])
def test_filtered_search_matches_brute_force(spark, threshold):
    rng = Random(1)
    vocabulary = [f"w{n}" for n in range(70)]
    templates = [
        Template(str(n), " ".join(rng.sample(vocabulary, n)), "w0")
        for n in (1, 2, 3, 5, 5, 10, 15, 40)
    ]
    texts = [
        " ".join(rng.choices(vocabulary, range(1, 71), k=rng.randrange(300)))
        for _ in range(40)
    ]
    stride, expected = block_stride(templates), []
    for doc_id, words in enumerate(map(tokens, texts)):
        for start in range(0, max(len(words) - stride, 1), stride):
            for template_index, template_tokens in enumerate(
                set(tokens(template.text)) for template in templates
            ):
                containment = Fraction(
                    len(template_tokens & set(words[start : start + 2 * stride])),
                    len(template_tokens),
                )
                if containment >= Fraction(threshold):
                    expected.append(
                        (doc_id, start, template_index, round(float(containment), 9))
                    )
    matches_df = find_matches(make_documents(spark, texts), templates, float(threshold))
    assert len(expected) > 50
    assert_same_rows(
        matches_df.select("doc_id", "block_start", "template", "containment"), expected
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|hashpartitioning",
        get_executed_plan(matches_df),
    )


def test_license_names_match_once_at_every_offset_and_in_edge_case_rows(
    spark, as_if_large
):
    texts = [
        f"{generate_text(n, n)} Under the\nMIT_license{' cc by nc' * (n % 3)} {generate_text(n, n % 5)}"
        for n in range(140)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "nc by cc",
        "cc x by nc",
        "écc by nc",
        "UNDER THE MİT LİCENSE",
        "apache license version 20",
    ]
    texts += [
        generate_text(0, 100_000) + " Apache License, Version 2.0",
        "cc by nc " * 5000,
        "CC-BY-NC",
        "CC-BY-NC",
    ]
    ids = [*range(len(texts) - 3), None, -1, -1]
    scanned_df = scan_licenses(
        with_conflicting_columns(
            make_documents(spark, texts, ids), "words", "label", "row_id"
        )
    )
    assert_same_rows(
        scanned_df.selectExpr(*scanned_df.columns[:5], "array_join(named_labels, ',')"),
        [
            (doc_id, *expected_mentions(text))
            for doc_id, text in zip(ids, texts, strict=True)
        ],
    )


def test_each_notice_gets_only_its_own_label(spark):
    texts = [
        f"{generate_text(n, 50)}\n{notice.text}.\n{generate_text(n + 1, 50)}"
        for n, notice in enumerate(NOTICE_TEMPLATES)
    ]
    scanned_df = scan_licenses(make_documents(spark, texts)).selectExpr(
        "doc_id", "array_join(labels, ',')", "score"
    )
    assert_same_rows(
        scanned_df,
        [(n, notice.label, 1.0) for n, notice in enumerate(NOTICE_TEMPLATES)],
    )


def test_reworded_notice_is_scored_by_containment(spark):
    reworded_notice = "Released under the GNU General Public License, version 3"
    scanned_df = scan_licenses(
        make_documents(
            spark, [reworded_notice, "the general public holds a license", None]
        )
    )
    assert_same_rows(
        scanned_df.selectExpr("doc_id", "array_join(labels, ',')", "score"),
        [(0, "gpl-3", round(8 / 9, 9)), (1, "", 0.0), (2, "", 0.0)],
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_job_counts_license_mentions_in_sample_documents(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents").collect()
    labelled_df = jobs.license_labels(spark, sample_dir).drop("labels", "score")
    assert_same_rows(
        labelled_df, [(doc.doc_id, *expected_mentions(doc.text)) for doc in docs]
    )
