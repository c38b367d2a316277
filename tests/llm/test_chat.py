from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from electorate.llm.chat import (
    TAGGED_TEMPLATE,
    ChatTemplate,
    Turn,
    format_conversations,
    parse_tagged,
    render_examples,
)
from electorate.llm.queries import chat_digests
from tests.llm.support import table
from tests.support.results import collect_sorted

TURNS_SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"

# All conversations in this file are synthetic test data.
DIALOGUE = list(map(Turn, ["user", "assistant"] * 2, ["2+2?", "hm|4", "4", "4"]))

MARKUP_STRATEGY = st.lists(
    st.sampled_from([*TAGGED_TEMPLATE.control_strings, *"\\<\n#é"])
).map("".join)


def span_texts(example):
    text, spans, _ = example
    return [text[span.text_start : span.text_end] for span in spans]


@settings(max_examples=300)
@given(
    st.lists(st.builds(Turn, MARKUP_STRATEGY, MARKUP_STRATEGY), min_size=1, max_size=5)
)
def test_turns_round_trip_through_markup_and_spans(turns):
    (example,) = render_examples(turns, TAGGED_TEMPLATE)
    text, spans, rewritten = example
    assert list(parse_tagged(text)) == turns
    assert list(map(TAGGED_TEMPLATE.unescape, span_texts(example))) == [
        turn.text for turn in turns
    ]
    assert [list(parse_tagged(text[s.start : s.end])) for s in spans] == [
        [turn] for turn in turns
    ]
    assert not rewritten


@settings(max_examples=300)
@given(MARKUP_STRATEGY)
def test_escapes_self_overlapping_control_strings(text):
    template = ChatTemplate(TAGGED_TEMPLATE.render, ("###",))
    assert "###" not in template.escape(text)
    assert template.unescape(template.escape(text)) == text


def test_preamble_trimming_and_trailing_eos_do_not_split_example():
    def render(turns):
        return (
            "<s>"
            + "\n".join(f"{role}: {text.strip()}" for role, text in turns)
            + "</s>"
        )

    turns = [*DIALOGUE, Turn("user", "  padded ")]
    (example,) = render_examples(turns, ChatTemplate(render, ("<s>", "</s>")))
    assert span_texts(example) == ["2+2?", "hm|4", "4", "4", "padded"]
    assert [span.has_loss for span in example[1]] == [False, True, False, True, False]


def test_template_that_drops_earlier_reasoning_starts_new_example():
    def render(turns):
        history = [Turn(role, text.split("|")[-1]) for role, text in turns[:-1]]
        return TAGGED_TEMPLATE.render([*history, turns[-1]])

    first, second = render_examples(
        DIALOGUE, ChatTemplate(render, TAGGED_TEMPLATE.control_strings)
    )
    assert (span_texts(first), first[2]) == (["2+2?", "hm|4"], False)
    assert (span_texts(second), second[2]) == (["4", "4"], True)
    assert second[0] == render(DIALOGUE)


def test_rejects_unescapable_control_strings():
    with pytest.raises(ValueError):
        ChatTemplate(TAGGED_TEMPLATE.render, ("#",))


def test_splits_long_conversations_at_max_turns(spark):
    rows = [(1, min(n, 30), "user", f"{n:03}") for n in range(100)] + [
        (2, 900, "user", "x")
    ] * 2
    examples = format_conversations(
        table(spark, rows[::-1], TURNS_SCHEMA), max_turns=8
    ).collect()
    sorted_examples = sorted(examples, key=lambda example: example[:3])
    parsed_texts = [
        turn.text for example in sorted_examples for turn in parse_tagged(example.text)
    ]
    assert parsed_texts == [text for *_, text in rows]
    assert max(len(example.spans) for example in examples) == 8
    assert {(example.conv_id, example.is_split) for example in examples} == {
        (1, True),
        (2, False),
    }


def test_digests_handle_edge_cases_and_long_conversations(spark):
    duplicate_turn = (1, "user", "</turn>")
    conversations = {
        None: [(0, "user", "lost")],
        1: [
            (0, None, "\\"),
            (1, "assistant", None),
            duplicate_turn,
            duplicate_turn,
            (None, "a", ""),
        ],
        2: [(n, ("user", "assistant")[n % 2], f"é{n}") for n in range(1_200)],
        3: [(0, "assistant", "<turn>😀" * 200_000)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]

    def expected_digests(turns):
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        return len(turns), full_digest, len(loss_text), loss_digest

    actual = chat_digests(table(spark, rows[::-1], TURNS_SCHEMA)).drop(
        "formatted_chars"
    )
    assert collect_sorted(actual) == [
        (conv_id, *expected_digests(turns)) for conv_id, turns in conversations.items()
    ]


def test_empty_input(spark):
    assert format_conversations(table(spark, [], TURNS_SCHEMA)).isEmpty()
