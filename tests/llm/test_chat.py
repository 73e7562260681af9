"""Tests for chat formatting. All conversations are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shopstrata.llm import chat
from shopstrata.llm.chat_template import ChatTemplate, TokenRates
from tests.llm.corpus import generate_text, table

TEMPLATE = ChatTemplate()
TRICKY_TEXT = st.lists(
    st.sampled_from([*TEMPLATE.reserved, "<|says|>", "<|image|>", *"<|/s>[\\\n é🙂"])
).map("".join)


def part(
    part_type, text=None, uri=None, width=None, height=None, seconds=None, pages=None
):
    return part_type, text, uri, width, height, seconds, pages


def format_texts(spark, rows, **options):
    turns = table(spark, "conversations", rows).withColumn(
        "parts", chat.text_parts("text")
    )
    return (
        chat.format_chats(turns, **options)
        .orderBy("conv_id", "block", "segment")
        .collect()
    )


def test_attachments_render_as_placeholders_in_order(spark):
    question = [
        part("text", "Sée "),
        part("image", uri="a.png", width=57, height=28),
        part("audio", uri="b.wav", seconds=1.5),
        None,
        part(None, "<|image|>?"),
    ]
    answer = [
        part("text", "Here"),
        part("document", uri="c.pdf", pages=2),
        part("video"),
        part("text", "."),
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    turns = spark.createDataFrame(
        rows, f"conv_id long, turn int, role string, parts {chat.PARTS}"
    )
    [row] = chat.format_chats(turns).collect()

    assert row.text == (
        "<s>user<|says|>Sée <|image|><|audio|><\\|image|>?</s>\n"
        "<s>assistant<|says|>Here<|document|><|document|>.</s>\n"
        "<s>user<|says|></s>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Here", "."]
    assert row.attachments == [
        ("image", "a.png", 19, 3),
        ("audio", "b.wav", 28, 38),
        ("document", "c.pdf", 77, 1536),
        ("document", None, 89, 256),
    ]
    assert (row.n_turns, row.attachment_tokens) == (3, 1833)


@given(
    st.lists(
        st.tuples(
            st.just("assistant") | TRICKY_TEXT, st.lists(TRICKY_TEXT, max_size=3)
        ),
        max_size=4,
    )
)
def test_escaping_prevents_turn_injection_across_parts(turns):
    formatter = chat.ChatFormatter(TEMPLATE, TokenRates())
    for role, texts in turns:
        formatter.visit_turn(role, [{"type": "text", "text": text} for text in texts])
    _, text, loss_spans, _, _ = formatter.result()
    assert list(TEMPLATE.read_turns(text)) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    assert [text.count(reserved) for reserved in TEMPLATE.reserved] == [
        len(turns)
    ] * 3 + [0, 0]
    loss_text = "".join(TEMPLATE.unescape(text[start:end]) for start, end in loss_spans)
    assert loss_text == "".join(
        text for role, texts in turns if role == "assistant" for text in texts
    )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    sorted_turns = [
        (-4, None, "x"),
        (0, "assistant", None),
        (0, "user", "a"),
        (0, "user", "a"),
        (0, "user", "b"),
    ]
    sorted_turns.append((None, "user", generate_text(50_000, 0)))
    rows = format_texts(
        spark, [(1, *turn) for turn in reversed(sorted_turns)] + [(None, 0, "user", "")]
    )
    parsed_turns = [
        (row.conv_id, *turn) for row in rows for turn in TEMPLATE.read_turns(row.text)
    ]
    assert parsed_turns == [(None, "user", "")] + [
        (1, role or "", text or "") for _, role, text in sorted_turns
    ]


def test_splits_long_conversation_into_bounded_segments(spark):
    turns = [(1, min(i, 250), "assistant", f"reply {i:03}") for i in range(300)]
    [unsplit], segments = format_texts(spark, turns), format_texts(
        spark, turns, block_turns=100, segment_chars=500
    )
    assert (
        "".join(row.text for row in segments) == unsplit.text
        and sum(row.n_turns for row in segments) == 300
    )
    assert {row.block for row in segments} == {0, 1, 2} and max(
        len(row.text) for row in segments
    ) < 550


def test_custom_template_can_include_turn_end_in_loss_spans(spark):
    template = ChatTemplate(
        "<|start|>", "<|message|>", "<|end|>", reserved=("<|",), train_on_turn_end=True
    )
    [row] = format_texts(
        spark, [(1, 0, "user", "</s>"), (1, 1, "assistant", "ok")], template=template
    )
    assert (
        row.text
        == "<|start|>user<|message|></s><|end|><|start|>assistant<|message|>ok<|end|>"
    )
    assert "".join(row.text[start:end] for start, end in row.loss_spans) == "ok<|end|>"
    with pytest.raises(ValueError, match="reserved"):
        ChatTemplate(turn_start="### ")


def test_empty_input_returns_no_conversations(spark):
    assert format_texts(spark, []) == []
