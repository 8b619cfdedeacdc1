"""Deduplicate long passages across a corpus using a sparse suffix array.

1. In each window of ``min_words`` words, select the suffix starting at the seed (a short n-gram)
   with the lowest hash. This minimiser depends only on content, so all copies of a passage select
   the same suffix, and only about one suffix in twenty is needed.
2. Sort the selected suffixes by their first ``min_words`` words. A suffix shares its longest common
   prefix with an adjacent suffix, so one pass over adjacent pairs finds every candidate match.
   Adjacent suffixes with the same seed form a run.
3. Attach the surrounding words to each suffix, repartition by run, and extend the matches left and
   right. When a match reaches ``min_words`` words, keep the first occurrence.
4. Merge the remaining occurrences into maximal spans and remove them from the texts.

Runs are split at batch boundaries of the sorted array, so even a very frequent passage is spread
across tasks. The passages kept in these split runs are then deduplicated across runs.

A word is removed if and only if it is part of ``min_words`` consecutive words that also occur
earlier, either in a document with a lower id or in the same document. Words are compared by a
32-bit hash of their exact text, and whitespace between words is ignored.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from punchcard.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    list_lengths,
    ranges,
    get_bytes_and_offsets,
    counts_to_row_indices,
    run_start_mask,
    rebatch_by_text_size,
)
from punchcard.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_document_metadata,
    corpus_sort_key,
    select_keyed_texts,
    evaluate_once,
    temp_column_name,
    configure_arrow_batch_size,
    with_text,
)
from punchcard.llm.suffix_extension import Side, common_prefix_lengths, extend_matches
from punchcard.llm.words import (
    combine,
    hash_ngrams,
    reduce_sliding_windows,
    split_words,
    sliding_window_offsets,
)
from punchcard.sources.storage import stage

MIN_WORDS = 50
SEED_WORDS = 8

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_SUFFIX_SCHEMA = f"{DOC_KEY_SCHEMA}, position int"
_RUN_SCHEMA = "run bigint, is_cut boolean"


def find_repeated_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and sorted ``spans`` for each document with repeated text.

    A span is a zero-based, half-open range of words ``[start, end)``. ``seed_words`` affects
    performance but never the result. Rows with the same id and text count as one document. Null ids
    sort last, and different texts with the same id are ordered by text hash.
    """
    if min_words < 1 or seed_words < 1:
        raise ValueError("passages and seeds must have at least one word")
    configure_arrow_batch_size(docs.sparkSession)

    texts = select_keyed_texts(docs)
    seed_words = min(seed_words, min_words)
    suffixes = _select_minimiser_suffixes(texts, min_words, seed_words)
    match = struct("position", "start", "end", "run", "is_cut")
    matched = _match_adjacent_suffixes(suffixes, min_words, seed_words).groupBy(
        *DOC_KEY
    )
    matched = stage(matched.agg(sort_array(collect_set(match)).alias("matches")))
    extended = stage(
        _extend_suffix_matches(
            _with_context_words(texts, matched, min_words), min_words
        )
    )
    duplicates = extended.where("passage IS NULL").unionByName(
        _find_cross_run_duplicates(extended)
    )
    spans = collect_list(_make_span(col("start"), col("end") + min_words - 1))
    return stage(
        duplicates.groupBy(*DOC_KEY).agg(
            evaluate_once(sort_array(spans), _merge_spans).alias("spans")
        )
    )


def remove_repeated_spans(
    docs: DataFrame, spans_column: str | None = None, **options
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans`, along with their trailing whitespace.

    All rows are returned. Null texts and texts without repeats are unchanged, and a fully repeated
    text becomes empty. Other columns pass through, and ``n_chars`` is updated to match the text. If
    ``spans_column`` is set, that column holds the removed spans. Empty input returns no rows.
    """
    metadata_col = temp_column_name()
    span_bytes = 32 * size("spans")
    joined = join_document_metadata(
        docs, find_repeated_spans(docs, **options), metadata_col, fact_bytes=span_bytes
    )
    text = col("text")
    spans = col(metadata_col)["spans"]
    cleaned = with_text(
        joined, when(spans.isNull(), text).otherwise(_remove_spans(text, spans))
    )
    if spans_column:
        cleaned = cleaned.withColumn(spans_column, coalesce(spans, array()))
    return cleaned.drop(metadata_col)


def _select_minimiser_suffixes(
    texts: DataFrame, min_words: int, seed_words: int
) -> DataFrame:
    """Return each minimiser's ``position``, ``suffix`` and the range of window starts selecting it.

    Suffixes are encoded with one hash byte per word. Collisions can only overestimate a match's
    length, which the extension step corrects.
    """

    def select_minimisers(batches):
        for batch in rebatch_by_text_size(batches):
            words = split_words(batch["text"])
            starts, window_counts = sliding_window_offsets(words.counts, min_words)
            if not len(starts):
                continue
            seeds = hash_ngrams(words.hashes, seed_words)
            indexed_seeds = (seeds & ~_LOW_32_BITS_MASK) | np.arange(
                len(seeds), dtype=np.uint64
            )
            window_minima = reduce_sliding_windows(
                indexed_seeds, min_words - seed_words + 1, np.minimum
            )[starts]
            minimisers = (window_minima & _LOW_32_BITS_MASK).astype(np.int64)

            first = np.flatnonzero(run_start_mask(minimisers))
            last = np.append(first[1:], len(minimisers)) - 1
            position, row, offsets = (
                minimisers[first],
                counts_to_row_indices(window_counts)[first],
                counts_to_offsets(words.counts),
            )
            hash_bytes = np.pad(words.hashes.astype(np.uint8), (0, min_words))
            in_text = np.arange(min_words) < (offsets[row + 1] - position)[:, None]
            suffix_bytes = (
                sliding_window_view(hash_bytes, min_words)[position] * in_text
            )
            indices = {
                "position": position,
                "start": starts[first],
                "end": starts[last] + 1,
            }
            yield pa.record_batch(
                {name: batch[name].take(row) for name in DOC_KEY}
                | {
                    name: (index - offsets[row]).astype(np.int32)
                    for name, index in indices.items()
                }
                | {
                    "suffix": to_binary_array(
                        suffix_bytes.ravel(), min_words * np.arange(len(row) + 1)
                    )
                }
            )

    return texts.mapInArrow(
        select_minimisers, f"{_SUFFIX_SCHEMA}, start int, end int, suffix binary"
    )


def _match_adjacent_suffixes(
    suffixes: DataFrame, min_words: int, seed_words: int
) -> DataFrame:
    """Narrow each suffix's span to windows that end within its match with an adjacent suffix.

    ``run`` is the id of the run's first suffix, and ``is_cut`` flags runs that touch a batch
    boundary. The sort order is total, so a retried task produces the same runs.
    """

    def compare_adjacent(batches):
        for batch in filter(len, batches):
            suffix_bytes = get_bytes_and_offsets(batch["suffix"])[0].reshape(
                -1, min_words
            )
            lcp = common_prefix_lengths(suffix_bytes[1:], suffix_bytes[:-1])
            is_run_start = np.append(True, lcp < seed_words)
            run = np.cumsum(is_run_start) - 1
            run_heads = batch.filter(is_run_start)
            # Assume a full match across batch boundaries; the extension step verifies it.
            lcp = np.pad(lcp, 1, constant_values=min_words)
            match_end = batch["position"].to_numpy() + np.maximum(lcp[:-1], lcp[1:])
            end = np.minimum(batch["end"].to_numpy(), match_end - min_words + 1).astype(
                np.int32
            )
            matched = pa.record_batch(
                {name: batch[name] for name in (*DOC_KEY, "position", "start")}
                | {
                    "end": end,
                    "run": _names(run_heads)[run],
                    "is_cut": (run == 0) | (run == run[-1]),
                }
            )
            yield matched.filter(batch["start"].to_numpy() < end)

    return (
        suffixes.repartitionByRange("suffix", "doc_id", "position")
        .sortWithinPartitions("suffix", *DOC_KEY, "position")
        .mapInArrow(
            compare_adjacent, f"{_SUFFIX_SCHEMA}, start int, end int, {_RUN_SCHEMA}"
        )
    )


def _names(suffixes: pa.RecordBatch) -> np.ndarray:
    """Compute an id for each suffix by hashing its document key and position."""
    doc_id = suffixes["doc_id"]
    parts = (
        suffixes["text_hash"],
        doc_id.fill_null(0),
        doc_id.is_null(),
        suffixes["position"],
    )
    return reduce(combine, (np.asarray(part).astype(np.uint64) for part in parts)).view(
        np.int64
    )


def _corpus_ranks(suffixes: pa.RecordBatch) -> np.ndarray:
    """Return each suffix's dense rank in corpus order. Copies from duplicate rows share a rank."""
    order = pc.sort_indices(
        suffixes, [(name, "ascending") for name in (*DOC_KEY, "position")]
    )
    return np.cumsum(run_start_mask(_names(suffixes)[order]))[np.argsort(order)]


def _with_context_words(
    texts: DataFrame, matched: DataFrame, min_words: int
) -> DataFrame:
    """Add the ``left`` and ``right`` context words covered by each matched suffix's windows."""

    def extract_context(batches):
        for batch in rebatch_by_text_size(batches):
            words, matches = split_words(batch["text"]), batch["matches"].flatten()
            row = counts_to_row_indices(list_lengths(batch["matches"]))
            offset = (
                counts_to_offsets(words.counts)[row]
                + matches.field("position").to_numpy()
            )
            # Duplicate rows can put the same suffix on both sides of a batch boundary; keep one.
            is_first = run_start_mask(offset)
            row, offset, matches = (
                row[is_first],
                offset[is_first],
                matches.filter(is_first),
            )
            position, start, end = (
                column.to_numpy() for column in matches.flatten()[:3]
            )
            n_left = position - start
            n_right = end - position + min_words - 1
            hashes = words.hashes.astype(np.uint32)
            yield pa.record_batch(
                {name: batch[name].take(row) for name in DOC_KEY}
                | {name: matches.field(name) for name in ("position", "run", "is_cut")}
                | {
                    "left": to_binary_array(
                        hashes[-ranges(1 - offset, n_left)],
                        4 * counts_to_offsets(n_left),
                    )
                }
                | {
                    "right": to_binary_array(
                        hashes[ranges(offset, n_right)], 4 * counts_to_offsets(n_right)
                    )
                }
            )

    return (
        join_document_metadata(texts, matched, "found", "inner", 56 * size("matches"))
        .select(*DOC_KEY, "text", "found.matches")
        .mapInArrow(
            extract_context,
            f"{_SUFFIX_SCHEMA}, {_RUN_SCHEMA}, left binary, right binary",
        )
    )


def _extend_suffix_matches(suffixes: DataFrame, min_words: int) -> DataFrame:
    """Return one row per extended match, with duplicate windows starting in ``[start, end)``.

    Rows with a non-null ``passage`` hash are first occurrences within a run that touches a batch
    boundary, and still need to be deduplicated across runs.
    """

    def extend_batches(batches):
        for batch in _align_batches_to_runs(batches):
            left, right = (
                Side.of(batch[side], min_words) for side in ("left", "right")
            )
            is_duplicate = extend_matches(left, right, _corpus_ranks(batch))
            row, step = np.nonzero(
                np.diff(is_duplicate, axis=1, prepend=False, append=False)
            )
            yield _build_span_batch(batch, row[::2], step[::2], step[1::2])

            split_rows = np.flatnonzero(batch["is_cut"].to_numpy(zero_copy_only=False))
            steps = np.arange(min_words)
            min_step = min_words - right.counts[split_rows, None]
            is_full_window = (min_step <= steps) & (
                steps <= left.counts[split_rows, None]
            )
            row, step = np.nonzero(is_full_window & ~is_duplicate[split_rows])
            context = (
                np.hstack([left.words[split_rows, ::-1], right.words[split_rows]])
                .ravel()
                .astype(np.uint64)
            )
            passage_hashes = hash_ngrams(context, min_words)[
                (2 * row + 1) * min_words - step
            ]
            yield _build_span_batch(
                batch, split_rows[row], step, step + 1, passage_hashes.view(np.int64)
            )

    return (
        suffixes.repartition("run")
        .sortWithinPartitions("run", "right")
        .mapInArrow(
            extend_batches, f"{DOC_KEY_SCHEMA}, start int, end int, passage bigint"
        )
    )


def _align_batches_to_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no run is split, carrying each batch's last run over to the next."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_run_start = np.flatnonzero(run_start_mask(batch["run"].to_numpy()))[-1]
        pending = [batch[last_run_start:]]
        if last_run_start:
            yield batch[:last_run_start]
    yield from pending


def _build_span_batch(
    suffixes: pa.RecordBatch,
    row: np.ndarray,
    start_step: np.ndarray,
    end_step: np.ndarray,
    passage_hashes: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Convert ``[start_step, end_step)``, counted leftwards from each suffix, to word spans."""
    base = suffixes["position"].to_numpy()[row] + 1
    return pa.record_batch(
        {name: suffixes[name].take(row) for name in DOC_KEY}
        | {
            "start": (base - end_step).astype(np.int32),
            "end": (base - start_step).astype(np.int32),
        }
        | {
            "passage": (
                pa.nulls(len(row), pa.int64())
                if passage_hashes is None
                else passage_hashes
            )
        }
    )


def _find_cross_run_duplicates(matches: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each passage kept in a split run."""
    candidates = matches.where("passage IS NOT NULL")
    sort_key = struct(corpus_sort_key().alias("document"), "start")
    passage_stats = candidates.groupBy("passage").agg(
        F.min(sort_key).alias("first"), count("*").alias("runs")
    )
    duplicated = stage(passage_stats.where("runs > 1"))
    return (
        candidates.join(duplicated, "passage")
        .where(sort_key > col("first"))
        .select(*matches.columns)
    )


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(later["start"] > earlier["end"], lit(True))

    return zip_with(
        F.filter(spans, lambda span, index: has_gap(get(spans, index - 1), span)),
        F.filter(spans, lambda span, index: has_gap(span, get(spans, index + 1))),
        lambda first, last: _make_span(first["start"], last["end"]),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def slice_between_spans(words: Column) -> Column:
        return zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], size(words)),
            lambda start, end: array_join(F.slice(words, start + 1, end - start), ""),
        )

    segments = evaluate_once(
        regexp_extract_all(text, lit(r"\S+\s*"), 0), slice_between_spans
    )
    return concat(regexp_extract(text, r"\A\s*", 0), array_join(segments, ""))
