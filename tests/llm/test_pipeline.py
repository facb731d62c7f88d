import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from dealflow.llm.jobs import PIECE_MODEL
from dealflow.llm.vocabularies import read_vocabulary
from dealflow.session import create_literal_df
from dealflow.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = "\nSubscribe to our made-up newsletter"


def test_each_stage_processes_previous_stage_output(spark):
    texts = {n: generate_text(n, 80) + FOOTER for n in range(12)}
    texts |= dict.fromkeys(range(20, 32), generate_text(20, 80))
    texts |= {
        40: generate_text(5, 80) + " and more",
        41: generate_text(41, 80).upper(),
        None: generate_text(42, 30_000),
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, start=50))
    rows = [
        (n, text, None, ["a", "b", None][(n or 0) % 3], None)
        for n, text in texts.items()
    ]
    docs = with_conflicting_columns(
        create_literal_df(spark, [*rows, rows[1]], SCHEMA),
        "size",
        "doc",
        "words",
        "dropped",
        "result",
    )

    results, schema = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = materialize(stage(spark, docs, "unused"))
        results[name] = docs.collect()

    assert {row.doc_id for row in results["quality_rules"]} == {
        *range(12),
        *range(20, 32),
        40,
        None,
    }
    assert [row.doc_id for row in results["line_dedup"] if FOOTER in row.text] == [0]
    assert [row.doc_id for row in results["line_dedup"] if row.text == texts[20]] == [
        20
    ]
    deduplicated = results["near_dedup"]
    assert sorted((row.doc_id for row in deduplicated if row.text), key=str) == sorted(
        [*range(12), 20, None], key=str
    )
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in stage)
        for stage in (deduplicated, results["source_mixing"])
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    assert all(row.n_chars == len(row.text) > 0 for row in results["source_mixing"])
    decode = SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL)).decode
    mixed_texts = sorted(row.text for row in results["source_mixing"])
    assert sorted(decode(row.ids) for row in results["sentencepiece"]) == mixed_texts


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_literal_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "lang", "source", "n_chars", "ids", "n_tokens"]
    assert result.isEmpty()
