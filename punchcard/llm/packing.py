"""Pack documents into fixed-capacity training sequences with little padding.

:func:`split_documents` tokenises, :func:`pack_pieces` assigns each piece a sequence and offset, and
:func:`assemble_sequences` concatenates the pieces. Only the length histogram is collected to the
driver, where it is turned into a packing plan (see :mod:`punchcard.llm.packing_plan`). The n-th
piece of each length is assigned to the plan's n-th slot for that length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from punchcard.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    list_lengths,
    ranges,
    counts_to_row_indices,
    rebatch_by_text_size,
)
from punchcard.llm.bpe import REPLAY_BYTES, BpeCodec
from punchcard.llm.documents import select_texts, configure_arrow_batch_size
from punchcard.llm.packing_plan import Pattern, plan_sequences
from punchcard.llm.vocabulary import Vocabulary
from punchcard.sources.literals import literal_table
from punchcard.sources.storage import stage

CAPACITY = 1024

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOTS_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint,"
    " first_sequence bigint, per_sequence bigint, first_offset bigint"
)
_SHARDS_PER_TASK = 8


def split_documents(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Only documents over the capacity are split, and only their first piece may be short. Output
    columns: ``doc_id``, the 0-based ``piece`` index, its ``start`` in the document, ``length``, and
    ``ids`` as little-endian uint32 values. A null or empty text yields only ``eos_id``. Each row is
    a separate document, even with a null or duplicate ID. Other columns are ignored, and empty
    input returns no rows.
    """
    configure_arrow_batch_size(docs.sparkSession)
    codec = BpeCodec(vocabulary)

    def split_batches(batches):
        for batch in rebatch_by_text_size(batches, REPLAY_BYTES):
            encoded = codec.encode(batch["text"])
            token_counts = list_lengths(encoded)
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(token_counts), eos_id
            ).astype("<u4")
            piece_counts = token_counts // capacity + 1
            row_indices = counts_to_row_indices(piece_counts)
            piece_indices = ranges(0, piece_counts)
            ends = token_counts[row_indices] % capacity + 1 + piece_indices * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary_array(
                        ids, ids.itemsize * counts_to_offsets(lengths)
                    ),
                }
            )

    return select_texts(docs).mapInArrow(split_batches, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0, and their pieces are contiguous from offset 0. Every row gets its
    own slot, including duplicates. Existing ``sequence_id`` and ``offset`` columns are replaced, and
    other columns pass through. Raises ``ValueError`` if a length is null or outside 1 to
    ``capacity``. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    staged_pieces = stage(pieces.drop("sequence_id", "offset")).select(
        col("length").cast("bigint"),
        struct("*").alias("row"),
        struct("_metadata.file_name", "_metadata.row_index").alias("stored_at"),
    )
    histogram = _length_histogram(staged_pieces, capacity)
    # Safe to broadcast: the plan has a few patterns per length, regardless of the piece count.
    slots = literal_table(
        spark, _iter_slots(plan_sequences(histogram, capacity)), _SLOTS_SCHEMA
    )
    return (
        _rank_within_length(staged_pieces, histogram)
        .join(broadcast(slots), "length")
        .where("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, and list the pieces' ``doc_ids`` and ``lengths``.

    Duplicate rows are kept, and offset ties are broken by ``doc_id``. A null ``doc_id`` is kept,
    and null ``ids`` in any piece make the sequence's ``ids`` null. Empty input returns no rows.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _length_histogram(pieces: DataFrame, capacity: int) -> dict[int, int]:
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    return histogram


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add each piece's 0-based ``rank`` among pieces of the same length.

    Lengths can be heavily skewed, so each length is sharded in proportion to its count. In total
    there are a few shards per task plus one per length, regardless of corpus size.
    """
    spark = pieces.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shard_size = sum(histogram.values()) // (_SHARDS_PER_TASK * num_partitions) + 1
    lengths = range(max(histogram, default=0) + 1)
    shards_per_length = lit(
        np.array([histogram.get(length, 0) // shard_size + 1 for length in lengths])
    )
    shard = pmod(
        xxhash64("row.doc_id", "row.piece"),
        shards_per_length[col("length").cast("int")],
    )
    pieces = pieces.withColumn("share", shard)

    next_rank, shard_offsets = Counter(), []
    for length, shard_id, count in sorted(
        pieces.groupBy("length", "share").count().collect()
    ):
        shard_offsets.append((length, shard_id, next_rank[length]))
        next_rank[length] += count
    shard_offsets = literal_table(
        spark, shard_offsets, "length bigint, share bigint, first bigint"
    )
    shard_window = Window.partitionBy("length", "share").orderBy(
        "row.doc_id", "row.piece", "stored_at"
    )
    return (
        pieces.withColumn("rank", row_number().over(shard_window))
        .join(broadcast(shard_offsets), ["length", "share"])
        .withColumn("rank", col("first") + col("rank") - 1)
    )


def _iter_slots(plan: Sequence[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield rows that map each length's rank ranges to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for contents, repeats in plan:
        offset = 0
        for length, piece_count in contents:
            first_rank = next_rank[length]
            next_rank[length] += piece_count * repeats
            yield length, first_rank, next_rank[
                length
            ], first_sequence, piece_count, offset
            offset += piece_count * length
        first_sequence += repeats
