"""Render conversations as training text with a loss mask, using only DataFrame functions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from punchcard.llm.chat_events import PART_KEY
from punchcard.llm.documents import text_or_empty


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that renders a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    The three delimiters and the ``reserved`` strings are the control tokens. Inside a role or text,
    each is escaped with a backslash after its first character, even if it already has backslashes
    there. This prevents content from injecting a turn, is reversible, and changes no other text.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_chars = {token[:1] for token in self.controls}
        for token in self.controls:
            if len(token) < 2 or "\\" in token or first_chars & set(token[1:]):
                raise ValueError(
                    f"{token!r} must have two characters or more, no backslash, and no"
                    " character after its first that begins a control string"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in the text."""
        return regexp_replace(text, f"({self._openers()})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to recover the original text."""
        return regexp_replace(text, rf"({self._openers()})\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            body = substring_index(turn, self.turn_end, 1)
            role, text = (
                substring_index(body, self.role_end, side) for side in (1, -1)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_start)), ""), parse_turn
        )

    def trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text covered by each span of the loss mask."""
        return transform(
            loss_spans,
            lambda span: self.unescape(
                substring(formatted, span["start"] + 1, span["length"])
            ),
        )

    def _openers(self) -> str:
        """Build a regex that matches the first character of any control token, escaped or not."""
        return "|".join(
            rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
            for token in self.controls
        )


def render_conversations(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return the ``formatted`` text and its ``loss_spans`` for each ``conv_id`` and ``part``.

    ``messages`` come from ``reconstruct_messages``, or from ``assign_parts`` if already final. A
    full conversation is its parts concatenated in order, with the null part last. Each span holds
    the zero-based ``start`` and the ``length``, in code points, of one text from a trained role.

    Every row is rendered as a turn, including duplicates. Rows are ordered by ``turn``, nulls last,
    then by role and text. A null role or text is treated as empty. Other columns are ignored, and
    empty input returns no rows.
    """
    role, text = col("role"), col("text")
    header = concat(
        lit(template.turn_start), template.escape(role), lit(template.role_end)
    )
    turns = (
        messages.select(
            *PART_KEY, "turn", *(text_or_empty(c).alias(c) for c in ("role", "text"))
        )
        .withColumn("opening", length(header))
        .withColumn(
            "written", concat(header, template.escape(text), lit(template.turn_end))
        )
    )
    cumulative_window = (
        Window.partitionBy(*PART_KEY)
        .orderBy(asc_nulls_last("turn"), role, text)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    span = struct(
        (col("start") + col("opening")).alias("start"),
        (length("written") - col("opening") - len(template.turn_end)).alias("length"),
    )
    sorted_turns = sort_array(collect_list(struct("start", "written")))
    loss_spans = sort_array(
        collect_list(when(role.isin(*template.trained_roles), span))
    )
    start_offset = F.sum(length("written")).over(cumulative_window) - length("written")
    return (
        turns.withColumn("start", start_offset.cast("int"))
        .groupBy(*PART_KEY)
        .agg(
            array_join(sorted_turns["written"], "").alias("formatted"),
            loss_spans.alias("loss_spans"),
        )
    )
