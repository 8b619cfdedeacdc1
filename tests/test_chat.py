from punchcard.chat.questions import route_questions, tag_question_terms
from punchcard.chat.replies import split_methodology
from tests.support import collect_by_key, records, make_tables, to_sorted_tuples


def chat(spark, speaker, *texts, **tables):
    # The chat messages in these tests are synthetic.
    messages = records(
        "message_id speaker message_text",
        *((n, speaker, text) for n, text in enumerate(texts)),
    )
    return make_tables(spark, agent_messages=messages + messages[:1], **tables)


def test_matches_terms_at_end_of_long_question(spark):
    source = chat(spark, "user", "um " * 30_000 + "promo codes")
    assert to_sorted_tuples(route_questions(spark, source)) == [(0, "marketing", 1, 1)]
    assert to_sorted_tuples(tag_question_terms(spark, source)) == [
        (0, "table", "coupons", "promo codes", 1)
    ]


def test_overlapping_and_ambiguous_terms_match_all_targets(spark):
    stores = [{"store_id": 1, "region": "Walla-Walla"}]
    source = chat(
        spark, "user", "Account  STATUS in walla walla walla; statuses", stores=stores
    )
    assert to_sorted_tuples(tag_question_terms(spark, source).drop("message_id")) == [
        ("column", "is_active", "status", 1),
        ("column", "member_status", "account status", 1),
        ("column", "member_status", "status", 1),
        ("value", "region", "walla walla", 2),
    ]


def test_custom_vocabulary_replaces_default(spark):
    vocabulary = {
        "table": {"member_transactions": ("till rolls",)},
        "column": {"stores.opened_date": ("first day", "day")},
    }
    source = chat(spark, "user", "till rolls by first day and tier")
    assert collect_by_key(
        tag_question_terms(spark, source, vocabulary=vocabulary), "term", "target"
    ) == {
        "till rolls": "member_transactions",
        "first day": "stores.opened_date",
        "day": "stores.opened_date",
    }


def test_splits_replies_at_first_heading(spark):
    expected = {
        "Ten.\u00a0\n**how I got THESE numbers** Counted.\n": ("Ten.", "Counted."),
        "#### How I got these numbers": ("#", None),
        "##How I got these numbers a ## How I got these numbers": (
            "",
            "a ## How I got these numbers",
        ),
        "# How I got these numbers ": ("# How I got these numbers ", None),
        None: (None, None),
    }
    split_df = split_methodology(spark, chat(spark, "assistant", *expected))
    assert collect_by_key(split_df, "message_id", "body", "methodology") == dict(
        enumerate(expected.values())
    )


def test_heading_is_matched_literally(spark):
    source = chat(spark, "assistant", "Ten. ## Method (v1.0)? Counted.")
    split_df = split_methodology(spark, source, heading="Method (v1.0)?")
    assert to_sorted_tuples(split_df) == [(0, "Ten.", "Counted.")]
