"""Tests for chat message reconstruction and rendering. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit

from punchcard.llm.chat_events import EVENT_TYPES, reconstruct_messages, assign_parts
from punchcard.llm.chat_template import ChatTemplate, render_conversations
from punchcard.sources.literals import literal_table
from tests.llm.corpora import sort_rows, collect_sorted_rows
from tests.support import get_physical_plan

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
EXTRA_COLUMNS = dict.fromkeys(("part", "log", "state", "start", "event"), "extra")


def with_extra_columns(df):
    return df.withColumns({name: lit(value) for name, value in EXTRA_COLUMNS.items()})


def make_events_df(spark, events):
    return with_extra_columns(literal_table(spark, events, EVENT_SCHEMA).repartition(3))


def make_messages_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return assign_parts(with_extra_columns(literal_table(spark, rows, schema)))


def test_applies_deltas_edits_regenerations_and_deletes_in_sequence_order(spark):
    events = [
        (1, 0, 10, 1, "message", "user", "Helo"),
        (1, 0, 10, 7, "edit", None, "Hello"),
        (1, 1, 11, 2, "message", "assistant", ""),
        (1, 1, 11, 3, "delta", None, "Go away"),
        (1, 1, 11, 8, "regenerate", None, None),
        (1, 1, 11, 9, "delta", None, "Hi"),
        (1, 1, 11, 9, "delta", None, "Hi"),
        (1, 1, 11, 10, "delta", None, "!"),
        (1, 1, 11, 11, "delta", None, "!"),
        (1, 1, 11, 12, "typing", None, "?"),
        (1, 1, 11, 13, None, None, "?"),
        (1, 2, 12, 4, "message", "user", "Rude"),
        (1, 2, 12, 5, "delete", None, None),
        (1, 2, 12, 6, "delta", None, "late"),
        (2, 0, 20, 1, "delete", "user", None),
        (2, 0, 20, 2, "edit", None, "back"),
        (None, None, None, None, "delta", None, "b"),
        (None, None, None, None, "message", None, "a"),
    ]
    assert collect_sorted_rows(
        reconstruct_messages(make_events_df(spark, events[::-1])),
        "conv_id",
        "turn",
        "role",
        "text",
    ) == [
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "Hi!!"),
        (2, 0, "user", "back"),
        (None, None, "", "ab"),
    ]


def test_reconstruction_matches_sequential_replay_of_random_events(spark):
    rng, events, messages = random.Random(5), [], {}
    for seq in range(3000):
        conv_id = rng.randrange(8)
        turn = rng.randrange(-5, 70)
        kind = rng.choice([*EVENT_TYPES, "delta", "delta", "typing"])
        role = rng.choice([None, None, "user", "assistant"])
        text = rng.choice([None, "", f"é{seq}"]) if seq % 500 else "long " * 200_000
        events += [(conv_id, turn, turn, seq, kind, role, text)] * rng.randint(1, 2)
        if kind in EVENT_TYPES:
            current_role, current_text, is_deleted = messages.get(
                (conv_id, turn), ("", "", False)
            )
            if kind != "delta":
                current_text, is_deleted = "", kind == "delete"
            messages[conv_id, turn] = (
                role or current_role,
                current_text + (text or ""),
                is_deleted,
            )
    rng.shuffle(events)
    actual = collect_sorted_rows(
        reconstruct_messages(make_events_df(spark, events)),
        "conv_id",
        "turn",
        "role",
        "text",
    )
    assert actual == sort_rows(
        (*key, *message) for key, (*message, deleted) in messages.items() if not deleted
    )


def test_renders_formatted_text_and_loss_mask(spark):
    rows = [
        (1, None, None, None),
        (1, 1, "assistant", "🎉</s>"),
        (1, 1, "assistant", "🎉</s>"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
    ]
    null_part, actual = (
        render_conversations(make_messages_df(spark, rows)).orderBy("part").collect()
    )
    assert (null_part.formatted, null_part.loss_spans) == ("<s><|text|></s>", [])
    assistant_turn = r"<s>assistant<|text|>🎉<\/s></s>"
    assert (
        actual.formatted
        == f"<s>user<|text|>a</s><s>user<|text|>b</s>{assistant_turn}{assistant_turn}"
    )
    loss_texts = [
        actual.formatted[start : start + length] for start, length in actual.loss_spans
    ]
    assert loss_texts == [r"🎉<\/s>"] * 2


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", ())],
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *(token[1:] for token in template.controls),
        *"<[\\\\\n$é🎉",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    rows = [
        (
            n // 5,
            n % 5,
            rng.choice(["assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(900)
    ]
    rows.append((900, 0, "assistant", "<" + "\\" * 300_000 + "s>"))
    formatted = col("formatted")
    parsed_df = render_conversations(make_messages_df(spark, rows), template).select(
        "conv_id",
        template.parse(formatted),
        template.trained_texts(formatted, col("loss_spans")),
        formatted,
    )
    for conv_id, turns, loss_texts, text in parsed_df.collect():
        expected_turns = [row[2:] for row in rows if row[0] == conv_id]
        assert list(map(tuple, turns)) == expected_turns
        assert loss_texts == [
            content for role, content in expected_turns if role == "assistant"
        ]
        assert sum(map(text.count, template.controls)) == 3 * len(expected_turns)


def test_splits_large_conversation_into_bounded_parts_with_one_shuffle(spread_out):
    events = [(1, n, n, n, "message", "user", str(n)) for n in range(-10, 1000)]
    rendered_df = render_conversations(
        reconstruct_messages(
            literal_table(spread_out, events, EVENT_SCHEMA), turns_per_part=50
        )
    )
    plan = get_physical_plan(rendered_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    parts = [
        text
        for _, text in sorted(collect_sorted_rows(rendered_df, "part", "formatted"))
    ]
    assert len(parts) == 20
    assert "".join(parts) == "".join(
        f"<s>user<|text|>{n}</s>" for n in range(-10, 1000)
    )


def test_handles_empty_log_and_rejects_unescapable_template(spark):
    assert (
        sort_rows(
            render_conversations(
                reconstruct_messages(make_events_df(spark, []))
            ).collect()
        )
        == []
    )
    with pytest.raises(ValueError):
        ChatTemplate(role_end="\n")
