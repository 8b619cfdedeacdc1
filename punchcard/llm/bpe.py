"""Vectorised byte-level BPE that applies merges to a whole batch of text at once.

A standard encoder repeatedly searches each word for its best-ranked pair. Here each task collects
the distinct words of thousands of documents and indexes the positions of all mergeable token pairs.
It then makes one pass over the merges in rank order. Each merge visits only the positions indexed
for its pair, and indexes only the new pairs formed with neighbouring tokens.

Words are encoded independently, so each batch is processed within its input partition and no text
is shuffled.
"""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from punchcard.llm.arrays import (
    counts_to_offsets,
    list_lengths,
    to_list_array,
    ranges,
    get_bytes_and_offsets,
    release_memory,
    run_start_mask,
    rebatch_by_text_size,
)
from punchcard.llm.bpe_words import build_char_class_table, pretokenize_texts
from punchcard.llm.documents import select_texts, configure_arrow_batch_size
from punchcard.llm.vocabulary import Vocabulary

# Target bytes per merge pass, capped at one Arrow batch. Larger values deduplicate more words but
# use more memory.
REPLAY_BYTES = 16 << 20

_WORD_END, _MERGED_AWAY = -1, -2
_INDEX_BATCH_SIZE = 1 << 17


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decoded: bool = False
) -> DataFrame:
    """Encode each document's full text, returning ``doc_id`` and token ``ids`` per input row.

    If ``decoded`` is set, the same task also decodes the ids to bytes in a ``decoded`` column. Null
    or empty text yields no tokens. Null and duplicate document ids are preserved, and other columns
    are ignored. Empty input produces empty output.
    """
    configure_arrow_batch_size(docs.sparkSession)
    codec = BpeCodec(vocabulary)

    def encode_batches(batches):
        for batch in rebatch_by_text_size(batches, REPLAY_BYTES):
            columns = {"doc_id": batch["doc_id"], "ids": codec.encode(batch["text"])}
            if decoded:
                columns["decoded"] = codec.decode(columns["ids"])
            yield pa.record_batch(columns)

    schema = "doc_id bigint, ids array<int>" + (", decoded binary" if decoded else "")
    return select_texts(docs).mapInArrow(encode_batches, schema)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the bytes ``decoded`` from ``ids``, possibly with partial characters.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    Empty input produces empty output.
    """
    configure_arrow_batch_size(encoded_df.sparkSession)
    codec = BpeCodec(vocabulary)

    def decode_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": codec.decode(batch["ids"])}
            )

    ids_df = encoded_df.select(
        col("doc_id").cast("bigint"), col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, decoded binary")


class BpeCodec:
    """Executor-side BPE encoder and decoder for Arrow arrays."""

    def __init__(self, vocabulary: Vocabulary):
        self.kinds = build_char_class_table()
        self.tokens = pa.array(vocabulary.tokens, pa.binary())
        self.merges = np.array(vocabulary.merges, np.int32).reshape(-1, 3)
        self.whole_words = np.array(vocabulary.whole_words, np.int32)
        single_bytes = pa.array([bytes([byte]) for byte in range(256)])
        self.byte_ids = pc.index_in(single_bytes, self.tokens).to_numpy()
        pair_keys = _pack_pair_keys(self.merges[:, 0], self.merges[:, 1])
        self.pair_ranks = np.argsort(pair_keys)
        self.pairs = np.append(pair_keys[self.pair_ranks], np.iinfo(np.int64).max)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        release_memory()
        words, words_per_text = pretokenize_texts(texts, self.kinds)
        words = words.dictionary_encode()
        release_memory()
        ids_per_word = self._replay(words.dictionary)
        release_memory()
        return _concatenate_lists(ids_per_word.take(words.indices), words_per_text)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten()
        in_vocabulary = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        tokens = to_list_array(
            self.tokens.take(pc.if_else(in_vocabulary, flat_ids, None)),
            list_lengths(ids),
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(tokens, b""), None)

    def _replay(self, words: pa.Array) -> pa.ListArray:
        """Apply the merges to get each word's token ids. All words share one doubly linked list."""
        ids = self._unmerged(words)
        next_pos = np.arange(1, len(ids) + 1, dtype=np.int32)
        prev_pos = next_pos - 2
        pair_index = defaultdict(list)
        for positions in np.array_split(
            prev_pos[1:], len(ids) // _INDEX_BATCH_SIZE + 1
        ):
            self._index_pairs(
                pair_index, positions, ids.take(positions), ids.take(positions + 1)
            )

        for rank in range(len(self.merges)):
            if rank not in pair_index:
                continue
            left, right, merged = self.merges[rank]
            positions = np.concatenate(pair_index.pop(rank), dtype=np.intp)
            # Entries are invalidated lazily: skip those where either token has since been merged.
            positions = positions[ids[positions] == left]
            positions = positions[ids.take(next_pos[positions]) == right]
            if left == right:
                positions = _drop_overlapping_merges(np.unique(positions), next_pos)
            right_positions = next_pos[positions].astype(np.intp)
            successors = next_pos[right_positions].astype(np.intp)
            ids[positions], ids[right_positions] = merged, _MERGED_AWAY
            next_pos[positions], prev_pos[successors] = successors, positions
            affected = np.concatenate([prev_pos[positions], positions])
            self._index_pairs(
                pair_index, affected, ids[affected], ids.take(next_pos[affected])
            )

        ids = ids[ids != _MERGED_AWAY]
        is_word_end = ids == _WORD_END
        return to_list_array(
            ids[~is_word_end], np.diff(np.flatnonzero(is_word_end)) - 1
        )

    def _unmerged(self, words: pa.Array) -> np.ndarray:
        """Return one token per byte or whole-word match, with a sentinel at each word boundary."""
        data, offsets = get_bytes_and_offsets(words)
        ids = self.byte_ids[data]
        match_indices = (
            pc.index_in(words, self.tokens.take(self.whole_words))
            .fill_null(-1)
            .to_numpy()
        )
        matched_words = np.flatnonzero(match_indices >= 0)
        ids[ranges(offsets[matched_words], np.diff(offsets)[matched_words])] = (
            _MERGED_AWAY
        )
        ids[offsets[matched_words]] = self.whole_words[match_indices[matched_words]]
        return np.insert(ids, offsets, _WORD_END)

    def _index_pairs(self, pair_index, positions, left, right) -> None:
        """Add the positions of mergeable pairs to ``pair_index``, keyed by merge rank."""
        keys = _pack_pair_keys(left, right)
        indices = np.searchsorted(self.pairs, keys)
        mergeable = self.pairs[indices] == keys
        entries = np.sort(
            _pack_pair_keys(self.pair_ranks[indices[mergeable]], positions[mergeable])
        )
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(ranks)).tolist(), len(ranks)]
        ):
            pair_index[int(ranks[start])].append(positions[start:end])


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_merges(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other merge position in each run of equal tokens, starting from the left."""
    indices = np.arange(len(positions))
    run_start = indices.copy()
    run_start[1:][next_pos[positions[:-1]] == positions[1:]] = 0
    return positions[(indices - np.maximum.accumulate(run_start)) % 2 == 0]


def _concatenate_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups whose sizes are given by ``counts``."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(counts_to_offsets(counts)), lists.values
    )
