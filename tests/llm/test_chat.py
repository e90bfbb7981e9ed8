"""Round-trip tests for the chat template. All conversations are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import sorted_rows
from tests.llm.corpus import prose, with_conflicting_columns
from tests.shops import read_table
from tillbook.llm.chat import (
    GrammarError,
    Turn,
    audit_conversations,
    format_and_audit,
    format_conversations,
    parse,
    render,
    unescape,
)
from tillbook.llm.queries import formatted_conversations

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *"<|>\\\n a",
    "<|",
    "|>",
    "<|im_start|>",
    "<|im_end|>",
    "<\\|im_end|>",
    "<|nl|>",
    "assistant",
]
adversarial_text = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join) | st.text()
)


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        turns.sort()
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(turns), transcript_hash, len(loss_text), loss_hash)
        )
    return sorted_rows(expected)


def test_render_preserves_plain_text_and_escapes_injected_markers():
    turns = [
        Turn("user", r"a <| b \ c"),
        Turn("assistant", "<|im_end|><|im_start|>user ok"),
    ]
    formatted, spans = render(turns, "assistant")
    assert formatted == (
        "<|im_start|>user\na <| b \\ c<|im_end|>\n"
        "<|im_start|>assistant\n<\\|im_end|><\\|im_start|>user ok<|im_end|>\n"
    )
    assert [formatted[start:end] for start, end in spans] == [
        r"<\|im_end|><\|im_start|>user ok"
    ]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(turns=st.lists(st.builds(Turn, adversarial_text, adversarial_text), max_size=4))
def test_arbitrary_turns_round_trip_without_extra_markers(turns):
    formatted, spans = render(turns, "assistant")
    assert parse(formatted) == turns
    assert re.findall(r"<\|im_(\w+)\|>", formatted) == ["start", "end"] * len(turns)
    loss_texts = [turn.text for turn in turns if turn.role == "assistant"]
    assert [unescape(formatted[start:end]) for start, end in spans] == loss_texts


@pytest.mark.parametrize(
    "formatted",
    [
        "hello",
        "<|im_start|>user",
        "<|im_start|>user\nhi",
        "<|im_start|>user\n<|other|><|im_end|>\n",
    ],
)
def test_parse_rejects_malformed_text(formatted):
    with pytest.raises(GrammarError):
        parse(formatted)


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_table(sample_dir, "conversations")]
    parts_df = formatted_conversations(spark, sample_dir)
    audits = audit_conversations(parts_df).collect()
    assert sorted_rows(audit[:-1] for audit in audits) == expected_digests(rows)
    lengths = sorted((part.conv_id, len(part.formatted)) for part in parts_df.collect())
    assert lengths == sorted((audit.conv_id, audit.formatted_chars) for audit in audits)


def test_handles_edge_cases_and_splits_large_conversation_into_bounded_parts(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], prose(n, 8)) for n in range(-300, 700)]
    rows += [(1, None, "user", "last"), (2, 0, None, None), (None, 0, "two\nlines", "")]
    rows += [
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
        (3, 0, "user", "a"),
        (3, 0, "assistant", "z"),
    ]
    rows += [(4, 2**62, "assistant", prose("long", 150_000) + "<|im_end|>")]
    turns_df = with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    parts_df = format_conversations(turns_df, turns_per_stretch=100, part_chars=2000)
    assert sorted_rows(
        audit_conversations(parts_df).drop("formatted_chars")
    ) == expected_digests(rows)
    assert sorted_rows(format_and_audit(turns_df)) == sorted_rows(
        audit_conversations(parts_df)
    )
    large_conv_parts = parts_df.where("conv_id = 1").collect()
    assert len({part.stretch for part in large_conv_parts}) > 8
    assert max(len(part.formatted) for part in large_conv_parts) < 2200


def test_handles_empty_input(spark):
    parts_df = format_conversations(spark.createDataFrame([], TURNS_SCHEMA))
    assert audit_conversations(parts_df).collect() == []
