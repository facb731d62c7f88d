"""Tests for chat formatting. All turns and attachments are synthetic."""

from hashlib import sha256

from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from dealflow.llm.chat import (
    ChatOptions,
    audit_conversations,
    format_and_audit,
    format_conversations,
    with_text_parts,
)
from dealflow.llm.chat_parts import PARTS_TYPE
from dealflow.llm.chat_template import escape, parse, unescape
from dealflow.llm.jobs import TOKEN_RANKS
from dealflow.llm.token_counts import RankedTokenizer
from dealflow.session import create_literal_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string"
FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[ROLE]",
    "<|image|>",
    "&lt;",
    "&amp;",
    "&",
    "<",
    "[",
    "s>",
    "lt;",
]


@search_settings(max_examples=300, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_escaped_text_round_trips_inside_a_turn(text):
    assert unescape(escape(text)) == text
    assert "<|image|>" not in escape(text)
    assert list(parse(f"<s>[INST]{escape(text)}[/INST]")) == [("user", text)]


def test_non_reserved_markup_is_not_escaped():
    assert escape("<b>a[0] && b</b>") == "<b>a[0] && b</b>"


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "See [IN"},
        None,
        {"text": "ST] 🌿"},
        {"type": "image", "uri": "fern.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "wind.ogg", "seconds": 2.01},
    ]
    assistant_parts = [
        {"text": "Read"},
        {"type": "document", "uri": "ferns.pdf", "pages": 2},
        {"text": "it"},
        {"type": "video"},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "tool", None),
    ]
    messages_df = create_literal_df(spark, rows, f"{SCHEMA}, parts {PARTS_TYPE}")
    row = format_conversations(
        messages_df, TOKEN_RANKS, ChatOptions(loss_on_end=True)
    ).first()

    assert row.formatted == (
        "<s>[INST]See &lsqb;INST] 🌿<|image|><|audio|>[/INST]"
        "[ANSWER]Read<|document|>it<|document|></s>[ROLE]tool[SAYS][/ROLE]"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "Read",
        "it",
        "</s>",
    ]
    attachment_tokens = [
        ("fern.png", 3),
        ("wind.ogg", 51),
        ("ferns.pdf", 2048),
        (None, 1),
    ]
    assert [(part.uri, part.n_tokens) for part in row.attachments] == attachment_tokens
    assert all(
        row.formatted.startswith(f"<|{part.type}|>", part.start)
        for part in row.attachments
    )
    encoded_texts = map(
        RankedTokenizer(TOKEN_RANKS).encode,
        ["See &lsqb;INST] 🌿", "Read", "it", "tool"],
    )
    assert row.n_tokens == 8 + sum(map(len, encoded_texts)) + sum(
        n_tokens for _, n_tokens in attachment_tokens
    )


def test_edge_case_and_long_conversations_round_trip_regardless_of_segmentation(spark):
    roles = ["user", "assistant", "system", None, "[SAYS]tool</s>", "Assistant"]
    conversations = {
        1: [
            (n, roles[n % 6], text)
            for n, text in enumerate(
                [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *FRAGMENTS], start=-9
            )
        ],
        2: [
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, "assistant", "b"),
            (0, "user", ""),
            (None, "a", "z"),
        ],
        None: [(n, roles[n % 2], generate_text(n, 3)) for n in range(700)],
        4: [(0, "assistant", generate_text(0, 50_000))],
    }
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))

    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    messages_df = with_conflicting_columns(
        create_literal_df(spark, rows, f"{SCHEMA}, text string"),
        "parts",
        "block",
        "formatted",
    )
    for options in (ChatOptions(), ChatOptions(turns_per_segment=4, segment_chars=30)):
        segments_df = format_conversations(
            with_text_parts(messages_df), TOKEN_RANKS, options
        )
        audit_df = audit_conversations(segments_df)
        assert_same_rows(audit_df.select(audit_df.columns[:5]), expected)
        assert_same_rows(
            format_and_audit(with_text_parts(messages_df), TOKEN_RANKS, options),
            audit_df,
        )
        assert (
            max(row.n_turns for row in segments_df.collect())
            <= options.turns_per_segment
        )


def test_empty_input_returns_no_rows(spark):
    messages_df = with_text_parts(
        create_literal_df(spark, [], f"{SCHEMA}, text string")
    )
    assert (
        audit_conversations(format_conversations(messages_df, TOKEN_RANKS)).collect()
        == []
    )
