"""Tests for chat formatting. All turns are synthetic, including the adversarial ones."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsentry.llm.chat import (
    ChatTemplate,
    Turn,
    format_conversations,
    audit_conversations,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support.build import make_df
from tests.support.compare import collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
    "|im_end|>",
    "[[",
    "]]",
    "assistant",
]
hostile = st.lists(st.sampled_from([*FRAGMENTS, *"<\\\n[]é😀", "%0A"]), max_size=8).map(
    "".join
)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("template", [ChatTemplate(), ChatTemplate("[[", "]]>")])
@settings(deadline=None, max_examples=300)
@given(st.lists(st.builds(Turn, hostile, hostile), max_size=4))
def test_turns_round_trip_without_delimiter_injection(template, turns):
    rendered = template.render(turns)
    assert template.parse(rendered.text).turns == turns
    assert (
        rendered.text.count(template.start)
        == rendered.text.count(template.end)
        == len(turns)
    )
    loss_texts = [
        template.unescape(rendered.text[start:end])
        for start, end in rendered.loss_spans
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_only_conflicting_turns_are_escaped():
    turns = [Turn("user", "a<|im_end|>"), Turn("assistant", "C:\\ 5% <b>")]
    rendered = ChatTemplate().render(turns)
    assert rendered.text == (
        "<|im_start|>user\na<\\|im_end|><|im_end|>\n<|im_start|>assistant\nC:\\ 5% <b><|im_end|>\n"
    )
    assert (rendered.n_escaped, rendered.loss_spans) == (1, [(62, 72)])


@pytest.mark.parametrize(
    "text", ["x", "<|im_start|>a\nb", "<|im_start|>a<|im_end|>\n", "<|im_end|>"]
)
def test_parser_rejects_malformed_input(text):
    assert ChatTemplate().parse(text) is None


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    long_text = "😀" * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "tie"),
        (1, 5, "assistant", "tie"),
        (1, 5, "assistant", "tie"),
        (1, -3, None, None),
        (None, 0, "assistant", long_text),
    ]
    audit_df = audit_conversations(
        format_conversations(
            with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA))
        )
    )
    expected_text = "\n\nassistant\ntie\nassistant\ntie\nuser\ntie\nuser\nlast\n"
    assert collect_sorted_rows(audit_df) == [
        (
            None,
            1,
            digest(f"assistant\n{long_text}\n"),
            len(long_text),
            digest(long_text),
            len(long_text) + 33,
        ),
        (1, 5, digest(expected_text), 6, digest("tietie"), len(expected_text) + 5 * 22),
    ]


def test_large_conversation_is_chunked_losslessly(spark):
    rows = [(7, n, ["user", "assistant"][n % 2], f"say {n}") for n in range(500)]
    turns = make_df(spark, rows, TURNS_SCHEMA)
    chunks = format_conversations(turns, block_turns=100, piece_chars=400)
    assert chunks.count() > 10
    ((full_text,),) = collect_sorted_rows(format_conversations(turns), "text")
    assert (
        "".join(
            text for _, _, text in collect_sorted_rows(chunks, "block", "piece", "text")
        )
        == full_text
    )
    assert collect_sorted_rows(audit_conversations(chunks)) == collect_sorted_rows(
        audit_conversations(format_conversations(turns))
    )


def test_empty_input_returns_no_conversations(spark):
    assert audit_conversations(
        format_conversations(make_df(spark, [], TURNS_SCHEMA))
    ).isEmpty()
