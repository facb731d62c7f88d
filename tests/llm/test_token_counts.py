from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dealflow.llm import jobs
from dealflow.llm.tables import read_corpus_table
from dealflow.llm.token_counts import (
    RankedTokenizer,
    count_field_tokens,
    count_section_tokens,
    line_lengths,
    sentence_lengths,
)
from dealflow.llm.vocabularies import read_vocabulary
from dealflow.session import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def offsets():
    """Return a function that computes reference token offsets with Hugging Face tokenizers and the same vocabulary."""
    tokenizer = Tokenizer.from_str(read_vocabulary("byte_bpe_50k.json").decode())
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def expected_token_attribution(spans, lengths, rule):
    char_to_section = [
        section for section, length in enumerate(lengths) for _ in range(length or 0)
    ]
    counts, n_crossing = [0] * (len(lengths) + 1), 0
    for start, end in spans:
        sections = [
            char_to_section[pos] if pos < len(char_to_section) else len(lengths)
            for pos in range(start, end)
        ]
        n_crossing += sections[0] != sections[-1]
        counts[
            {
                "first": sections[0],
                "last": sections[-1],
                "majority": Counter(sections).most_common(1)[0][0],
            }[rule]
        ] += 1
    return len(spans), n_crossing, counts[-1], counts[:-1]


@pytest.mark.parametrize("rule", ["first", "last", "majority"])
def test_attribution_matches_brute_force(spark, offsets, rule):
    rng = Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 12) + " internationally" for n in range(30)),
    ]
    rows = [
        (text, rng.choices([None, -1, 0, 1, 2, 3, 9], k=rng.randrange(50)))
        for text in texts
    ]
    docs = create_literal_df(
        spark, [*rows, ("no sections", None)], "text string, sections array<int>"
    )
    counts_df = count_section_tokens(
        with_conflicting_columns(docs, "counts", "n_tokens"),
        F.col("sections"),
        jobs.TOKEN_RANKS,
        rule,
    )
    results = counts_df.collect()
    assert len(results) == len(rows) + 1
    for row in results:
        expected = expected_token_attribution(
            offsets(row.text), row.sections or [], rule
        )
        assert (
            row.n_tokens,
            row.n_crossing,
            row.n_outside,
            row.section_tokens,
        ) == expected
        assert row.counts == "my counts"


def test_fields_are_concatenated_before_tokenization(spark):
    df = create_literal_df(
        spark,
        [("inter", None, "national")],
        "title string, text string, lengths string",
    )
    row = count_field_tokens(df, df.columns, jobs.TOKEN_RANKS, separator="").first()
    assert (row.text, row.n_tokens) == (None, 1)
    assert row.field_tokens == {"title": 0, "text": 0, "lengths": 1}


def test_line_and_sentence_lengths_cover_entire_text(spark):
    text = "One.  Two 2.5 🌿!\n\nThree\nFour"
    row = (
        make_documents(spark, [text])
        .select(line_lengths("text"), sentence_lengths("text"))
        .first()
    )
    assert list(row) == [[17, 1, 6, 4], [6, 12, 6, 4]]


def test_long_texts_and_whitespace_runs_are_not_truncated(spark):
    texts = ["word " * 300_000, " " * 1_500_000 + "word", "\n" * 300_001 + "word"]
    counts_df = count_section_tokens(
        make_documents(spark, texts), sentence_lengths("text"), jobs.TOKEN_RANKS
    )
    totals = [
        (row.n_tokens, sum(row.section_tokens))
        for row in sorted(counts_df.drop("text").collect())
    ]
    assert totals == [(300_001, 300_001), (1_500_000, 1_500_000), (150_002, 150_002)]


def test_splitting_at_long_whitespace_run_preserves_token_spans(offsets):
    text = "a" + " \n\n" * 40_000 + " b" + "\n" * 100_001
    starts, inclusive_ends = RankedTokenizer(jobs.TOKEN_RANKS).spans(text)
    assert list(
        zip(starts.tolist(), (inclusive_ends + 1).tolist(), strict=True)
    ) == offsets(text)


def test_empty_input_returns_empty_result(spark):
    assert (
        count_section_tokens(
            make_documents(spark, []), line_lengths("text"), jobs.TOKEN_RANKS
        ).collect()
        == []
    )


def test_job_counts_tokens_for_all_sample_documents(spark, sample_dir, offsets):
    texts = dict(
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    for row in jobs.sentence_token_counts(spark, sample_dir).collect():
        expected = expected_token_attribution(
            offsets(texts.pop(row.doc_id)), row.section_chars, "majority"
        )
        assert (row.n_tokens, row.n_crossing, 0, row.section_tokens) == expected
    assert not texts
