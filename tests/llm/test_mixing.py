from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from punchcard.llm import queries
from punchcard.llm.mixing import schedule_mix, count_sampled_words
from punchcard.sources.literals import literal_table
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    sort_rows,
    prose,
    collect_sorted_rows,
    stored,
    split_words,
)

# One source has half of the rows. In UTF-16 the last two names would sort in reverse order.
SOURCES = ["web"] * 6 + [None, "", "B", "a", "\uffee", "😀"]
CORPUS = [(n, prose(n, 1 + n * 7 % 60), SOURCES[n % 12]) for n in range(900)]


def make_corpus_df(spark, rows):
    schema = "doc_id bigint, text string, source string, size string, queue string, epoch string"
    return literal_table(
        spark, [(*row, *["clash"] * 3) for row in rows], schema
    ).repartition(3)


def reference_allocation(rows, weights, budget_ratio, max_epochs):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    names = sorted(sizes, key=lambda name: (name is None, name))
    active_weights = {
        name: weights[index % len(weights)] for index, name in enumerate(names)
    }
    capped = {}
    while True:
        remaining = budget_ratio * sizes.total() - sum(capped.values())
        targets = {
            name: remaining * weight / sum(active_weights.values())
            for name, weight in active_weights.items()
        }
        newly_capped = {
            n: max_epochs * sizes[n]
            for n in targets
            if targets[n] > max_epochs * sizes[n]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped
        active_weights = {
            name: weight
            for name, weight in active_weights.items()
            if name not in newly_capped
        }


def test_schedule_matches_sequential_weighted_fair_queuing(spread_out):
    schedule_df = schedule_mix(make_corpus_df(spread_out, CORPUS), (5, 2, 1), 1.5, 2)
    scheduled_rows = schedule_df.orderBy("position").collect()
    targets = {row.source: row.target for row in scheduled_rows}
    assert targets == pytest.approx(reference_allocation(CORPUS, (5, 2, 1), 1.5, 2))
    queues = defaultdict(list)
    for row in scheduled_rows:
        queues[row.source].append(row)
    for source, queue in queues.items():
        ids = [doc_id for doc_id, _, name in CORPUS if name == source]
        scheduled_ids = [row.doc_id for row in queue]
        first_epoch = scheduled_ids[: len(ids)]
        second_epoch = scheduled_ids[len(ids) :]
        assert (
            sorted(first_epoch)
            == sorted(second_epoch)
            == ids
            != first_epoch
            != second_epoch
        )

    def finish_time_key(name):
        return (
            (emitted_words[name] + queues[name][0].size) / targets[name],
            name is None,
            name,
        )

    budget = 1.5 * sum(len(split_words(text)) for _, text, _ in CORPUS)
    emitted_words = Counter()
    for position in range(1, len(scheduled_rows) + 1):
        row = queues[
            min((name for name in queues if queues[name]), key=finish_time_key)
        ].pop(0)
        assert (row.position, row.offset) == (position, emitted_words.total())
        assert row.is_taken == (emitted_words.total() + row.size / 2 <= budget)
        emitted_words[row.source] += row.size

    sampled_rows = [row for row in scheduled_rows if row.is_taken]
    cumulative_web_words = accumulate(
        row.size * (row.source == "web") for row in sampled_rows
    )
    for row, web_words in zip(sampled_rows, cumulative_web_words):
        assert abs(web_words - targets["web"] * (row.offset + row.size) / budget) < 120


def test_mix_depends_on_seed_but_not_plan_or_row_order(spark, spread_out):
    def collect_schedule(session, rows, seed):
        schedule_df = schedule_mix(
            make_corpus_df(session, rows), (5, 2, 1), 0.7, 3, seed
        )
        return collect_sorted_rows(schedule_df.drop("row"), "*")

    rows = CORPUS[:200] + CORPUS[:1] * 100
    assert (
        collect_schedule(spread_out, rows[::-1], 1)
        == collect_schedule(spark, rows, 1)
        != collect_schedule(spark, rows, 2)
    )


def test_named_weights_redistribute_excess_and_exclude_unlisted_sources(spark):
    doc_counts = {"small": 2, None: 100, "large": 100, "unnamed": 48}
    rows = [
        (n, "two words", name)
        for name, count in doc_counts.items()
        for n in range(count)
    ]
    schedule_df = schedule_mix(
        make_corpus_df(spark, rows), {"small": 9, None: 1, "large": 3}, 0.4, 2
    )
    totals_df = (
        count_sampled_words(schedule_df).groupBy("source", "target").sum("taken")
    )
    assert set(collect_sorted_rows(totals_df, "*")) == {
        ("small", 8, 8),
        (None, 48, 48),
        ("large", 144, 144),
        ("unnamed", 0, 0),
    }


def test_preserves_edge_case_rows_and_samples_all_with_oversized_budget(spark):
    rows = [
        (*row, "blank" if n < 3 else SOURCES[n % 12])
        for n, row in enumerate(EDGE_CASE_DOCS)
    ]
    result_df = count_sampled_words(
        schedule_mix(make_corpus_df(spark, rows), (5, 2, 1), 9, 2)
    )
    sizes = [(doc_id, len(split_words(text))) for doc_id, text, _ in rows]
    assert collect_sorted_rows(result_df, "doc_id", "size", "taken") == sort_rows(
        (n, s, 2 * s) for n, s in sizes
    )
    assert result_df.where("target <> 2 * source_size").isEmpty()


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    assert (
        count_sampled_words(schedule_mix(make_corpus_df(spark, []), (1,), 1, 1)).count()
        == 0
    )
    for arguments in [((), 1, 1), ((1, -1), 1, 1), ((1,), -1, 1), ((1,), 1, 0)]:
        with pytest.raises(ValueError):
            schedule_mix(make_corpus_df(spark, []), *arguments)


def test_each_stored_source_is_within_one_document_of_target(spark, data_dir):
    rows = stored(data_dir / "sf0.01", "documents", "doc_id", "text", "source")
    result_rows = queries.mixed_documents(spark, data_dir / "sf0.01").collect()
    assert sorted(row[:2] for row in result_rows) == sorted(
        (n, len(split_words(t))) for n, t, _ in rows
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in result_rows)
    for source, target in reference_allocation(rows, (5, 2, 1), 1.5, 2).items():
        source_rows = [row for row in result_rows if row.source == source]
        assert source_rows[0].target == pytest.approx(target)
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
