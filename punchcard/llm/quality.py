"""Document quality filtering: heuristic rules followed by a classifier trained on labels."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from punchcard.llm.arrays import (
    block_slices,
    list_lengths,
    to_list_array,
    get_bytes_and_offsets,
    release_memory,
    row_sums,
    counts_to_row_indices,
    rebatch_by_text_size,
)
from punchcard.llm.documents import (
    text_or_empty,
    select_texts,
    configure_arrow_batch_size,
)
from punchcard.llm.quality_model import (
    SparseFeatures,
    QualityModel,
    fit,
    extract_ngram_features,
)
from punchcard.llm.words import (
    HashedWords,
    combine,
    hash_ngrams,
    split_words,
    sliding_window_offsets,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
MIN_PROBABILITY = 0.5
TRAINING_ROWS = 4000

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_SAMPLE_SCHEMA = "draw bigint, quality boolean, columns array<int>, values array<float>"
_ASSESSMENT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, base_failed boolean, kept boolean, probability double"
)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS
) -> QualityModel:
    """Train a classifier on ``labels``, where ``quality`` is 1 for good documents and 0 for bad.

    Training uses the full text of at most ``max_rows`` labelled rows, sampled by lowest id hash;
    only their features are collected to the driver. Labels with a null or no matching document are
    skipped. Duplicate ids count once, using the lexicographically greatest text. If either class
    is missing, as with an empty table, the model accepts every document.
    """
    configure_arrow_batch_size(docs.sparkSession)

    def featurise(batches):
        for batch in rebatch_by_text_size(batches):
            families = extract_ngram_features(batch["text"], split_words(batch["text"]))
            columns, values, counts = zip(*families)
            row_order = np.argsort(
                np.concatenate([counts_to_row_indices(nnz) for nnz in counts]),
                kind="stable",
            )
            yield (
                batch.drop_columns("text")
                .append_column(
                    "columns",
                    to_list_array(np.concatenate(columns)[row_order], sum(counts)),
                )
                .append_column(
                    "values",
                    to_list_array(np.concatenate(values)[row_order], sum(counts)),
                )
            )

    typed_labels = labels.select(
        col("doc_id").cast("bigint"), col("quality").cast("boolean")
    )
    sampled_labels = (
        typed_labels.dropna().orderBy(xxhash64("doc_id"), "quality").limit(max_rows)
    )
    sample = (
        select_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(xxhash64("doc_id").alias("draw"), "quality")
        .agg(F.max("text").alias("text"))
        .mapInArrow(featurise, _SAMPLE_SCHEMA)
    )
    model = _fit_model(sample)
    # The driver would otherwise retain the memory used in training for the rest of the job.
    release_memory()
    return model


def _fit_model(features: DataFrame) -> QualityModel:
    sample = features.toArrow().sort_by(
        [("draw", "ascending"), ("quality", "ascending")]
    )
    columns, values = (sample[name].combine_chunks() for name in ("columns", "values"))
    flattened = (list_array.flatten().to_numpy() for list_array in (columns, values))
    return fit(
        SparseFeatures(*flattened, list_lengths(values)),
        sample["quality"].to_numpy().astype(bool),
    )


def assess_quality(
    model: QualityModel, column: str = "text", min_probability: float = MIN_PROBABILITY
) -> Column:
    """Return a struct of quality metrics and flags for the full text, treating null as empty.

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in those words.
    - ``n_symbols``: number of characters from ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by 5-grams that occur more than once in the text.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``kept``: the text passes those rules and ``probability`` is at least ``min_probability``.
    - ``probability``: the model's predicted probability that the text is good.
    """

    @arrow_udf(_ASSESSMENT_SCHEMA)
    def assess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (batch[rows] for batch in batches for rows in block_slices(batch)):
            words = split_words(texts)
            metrics = _compute_text_stats(texts, words)
            is_repetitive = (
                100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * words.counts
            )
            fails_rules = (words.counts < MIN_WORDS) | is_repetitive
            probability = model.probabilities(texts, words)
            passes_filter = ~fails_rules & (probability >= min_probability)
            metrics |= {
                "base_failed": fails_rules,
                "kept": passes_filter,
                "probability": probability,
            }
            yield pa.record_batch(metrics).to_struct_array()

    return assess(text_or_empty(column))


def filter_by_quality(docs: DataFrame, model: QualityModel, **options) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, unchanged.

    The filter depends only on the text: null and empty texts are dropped, and duplicate rows get
    the same result. Empty input returns no rows.
    """
    configure_arrow_batch_size(docs.sparkSession)
    return docs.where(assess_quality(model, **options)["kept"])


def _compute_text_stats(texts: pa.Array, words: HashedWords) -> dict[str, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    n_whitespace = np.diff(offsets) - row_sums(words.lengths, words.counts)
    lines_per_text = (
        list(filter(bytes.strip, t.split(b"\n")))
        for t in texts.cast(pa.binary()).to_pylist()
    )
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - n_whitespace,
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), offsets)
        ),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text], np.int64
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: HashedWords) -> np.ndarray:
    starts, window_counts = sliding_window_offsets(words.counts, REPEAT_WINDOW)
    keys = combine(
        hash_ngrams(words.hashes, REPEAT_WINDOW)[starts],
        counts_to_row_indices(window_counts),
    )
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[
        starts[order[np.append(duplicates, duplicates + 1)], None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return row_sums(is_repeated, words.counts)
