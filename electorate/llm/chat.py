"""Format conversations for training with any chat template, treated as a black box.

The template renders successively longer prefixes of a conversation. The difference between two
consecutive renderings is the new turn's span, and a second rendering with a sentinel in place of
the turn's text gives the text offsets. The text itself is never searched for, so it may resemble
markup or duplicate another turn.

A template rewrites history if a new turn changes earlier ones, e.g. by dropping old reasoning. In
that case the current example is emitted and a new one starts, with the rewritten turns as context
only. Each turn is therefore trained on once, as it was rendered when it was the latest turn.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from electorate.llm.batches import map_records
from electorate.llm.text import sanitize_text
from electorate.session import materialize

_EXAMPLE_SCHEMA = (
    "conv_id LONG, section LONG, part LONG, text STRING,"
    " spans ARRAY<STRUCT<role: STRING, start: LONG, end: LONG, text_start: LONG, text_end: LONG,"
    " has_loss: BOOLEAN>>, rewrites_history BOOLEAN"
)
# The sentinel is a Unicode noncharacter, which templates have no reason to emit or strip.
_MARKER = chr(0xFDD0)


class Turn(NamedTuple):
    """The role and text of one conversation turn."""

    role: str
    text: str


class Span(NamedTuple):
    """Offsets of a turn and its text in the rendered output, in code points, end-exclusive."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int
    has_loss: bool


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders a sequence of turns as a single string.

    Attributes:
        render: Any deterministic function of the turns. Roles and texts are already escaped.
        control_strings: Strings reserved for the template's markup. Each must have at least two
            characters and no backslash.
        loss_roles: Roles whose text contributes to the training loss.
    """

    render: Callable[[Sequence[Turn]], str]
    control_strings: tuple[str, ...]
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )

    def escape(self, text: str) -> str:
        """Double every backslash and insert one after each control string's first character."""
        patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.control_strings
        )
        return re.sub("|".join([r"\\", *patterns]), r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", text)


def _render_tagged(turns: Sequence[Turn]) -> str:
    return "".join([f"<turn>{role}<says>{text}</turn>\n" for role, text in turns])


TAGGED_TEMPLATE = ChatTemplate(_render_tagged, ("<turn>", "<says>", "</turn>"))


def parse_tagged(rendered: str) -> Iterator[Turn]:
    """Parse text rendered with ``TAGGED_TEMPLATE`` back into the original turns."""
    for turn in rendered.split("</turn>\n")[:-1]:
        yield Turn(
            *map(TAGGED_TEMPLATE.unescape, turn.removeprefix("<turn>").split("<says>"))
        )


def render_examples(
    turns: Sequence[Turn], template: ChatTemplate
) -> Iterator[tuple[str, list[Span], bool]]:
    """Yield each example's text, its non-context turn spans, and whether it follows a rewrite.

    A turn whose text the template omits gets an empty text span.
    """
    escaped = [Turn(*map(template.escape, turn)) for turn in turns]
    previous, spans, follows_rewrite = "", [], False
    for index, turn in enumerate(escaped):
        rendered = template.render(escaped[: index + 1])
        marked = template.render([*escaped[:index], turn._replace(text=_MARKER)])
        # Changes after the last turn's text, such as to a closing token, don't count as a rewrite.
        prefix_end = spans[-1].text_end if spans else 0
        if not rendered.startswith(previous[:prefix_end]):
            yield previous, spans, follows_rewrite
            spans, prefix_end, follows_rewrite = [], 0, True
        text_start = text_end = len(rendered)
        if (marker_pos := marked.rfind(_MARKER, prefix_end)) >= 0:
            text_start = min(marker_pos, len(rendered))
            text_end = max(text_start, len(rendered) - (len(marked) - marker_pos - 1))
        start = text_start if index else 0
        if spans:
            start = prefix_end + len(
                commonprefix([previous[prefix_end:], rendered[prefix_end:text_start]])
            )
            spans[-1] = spans[-1]._replace(end=start)
        role = turns[index].role
        has_loss = role in template.loss_roles
        spans.append(Span(role, start, len(rendered), text_start, text_end, has_loss))
        previous = rendered
    yield previous, spans, follows_rewrite


def format_conversations(
    turns: DataFrame, template: ChatTemplate = TAGGED_TEMPLATE, max_turns: int = 512
) -> DataFrame:
    """Convert rows of ``conv_id, turn, role, text`` into training examples.

    The output columns are ``conv_id, section, part, text, spans, rewrites_history, is_split``. Each
    conversation produces one example, unless the template rewrites history or it has more than
    ``max_turns`` rows. Oversized conversations are flagged ``is_split`` and split by turn number
    into sections, which are rendered independently and in parallel. Ordered by ``section, part``,
    a conversation's examples cover each of its turns exactly once.

    Rows are sorted by turn (nulls last), then by role and text; duplicate rows count as separate
    turns. Null roles and texts become empty strings, and text is never truncated. Rows with a null
    ``conv_id`` form a single conversation. Other columns are ignored. Empty input returns no rows.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        *(sanitize_text(name).alias(name) for name in Turn._fields),
    )
    turn_counts = rows.groupBy(F.col("conv_id").alias("long_id")).count()
    oversized = materialize(turn_counts.filter(F.col("count") > max_turns))
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))

    def build_examples(df: DataFrame, section: Column, is_split: bool) -> DataFrame:
        sorted_turns = (
            df.withColumn("section", section.cast("long"))
            .repartition("conv_id", "section")
            .sortWithinPartitions(
                "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
            )
            .select("conv_id", "section", "role", "text")
        )
        rendered = map_records(
            sorted_turns,
            partial(_render_sections, template, max_turns),
            _EXAMPLE_SCHEMA,
        )
        return rendered.withColumn("is_split", F.lit(is_split))

    section_id = F.expr(f"coalesce(turn DIV {max_turns}, {2**63 - 1})")
    unsplit = build_examples(
        rows.join(oversized, join_condition, "left_anti"), F.lit(0), False
    )
    return unsplit.union(
        build_examples(
            rows.join(oversized, join_condition, "left_semi"), section_id, True
        )
    )


def _render_sections(
    template: ChatTemplate, max_turns: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for key, section_rows in groupby(rows, itemgetter(0, 1)):
        # Duplicate turn numbers can push a section over max_turns.
        chunks = batched(
            (Turn(role, text) for *_, role, text in section_rows), max_turns
        )
        examples = (
            example for turns in chunks for example in render_examples(turns, template)
        )
        yield from ((*key, part, *example) for part, example in enumerate(examples))
