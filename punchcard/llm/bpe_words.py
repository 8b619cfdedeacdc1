"""GPT-2 style pre-tokenization: split texts into words, whose boundaries BPE merges never cross.

The words are the matches of ``SPLIT_PATTERN``. Whether a match starts at a character depends only
on nearby characters, so boundaries are found with vectorized operations instead of a regex.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from punchcard.llm.arrays import (
    to_binary_array,
    block_slices,
    get_bytes_and_offsets,
    run_start_mask,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Contraction suffixes, which form a separate word together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class, using Arrow's Unicode tables."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    characters = to_binary_array(
        data, np.append(_char_start_offsets(data), len(data))
    ).cast(pa.string())
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _SPACE: pc.utf8_is_space,
    }
    class_table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, predicate in predicates.items():
        class_table[
            code_points[predicate(characters).to_numpy(zero_copy_only=False)]
        ] = char_class
    # Arrow treats the four information separators as whitespace, but Unicode does not.
    class_table[0x1C:0x20] = _OTHER
    return class_table


def pretokenize_texts(
    texts: pa.Array, class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into words, returning each word's bytes and the word count per text."""
    data, text_offsets = get_bytes_and_offsets(texts)
    starts_by_block = (
        _word_start_offsets(texts[rows], class_table) + text_offsets[rows.start]
        for rows in block_slices(texts)
    )
    word_offsets = np.concatenate([*starts_by_block, [len(data)]])
    return to_binary_array(data, word_offsets), np.diff(
        np.searchsorted(word_offsets, text_offsets)
    )


def _word_start_offsets(texts: pa.Array, class_table: np.ndarray) -> np.ndarray:
    """Return the byte offset of each word in the concatenated texts."""
    data, text_offsets = get_bytes_and_offsets(texts)
    char_offsets = _char_start_offsets(data)
    lead_bytes = np.pad(data[char_offsets], (0, 2))
    char_classes = class_table[
        np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    ]
    is_text_boundary = np.zeros(len(lead_bytes), bool)
    is_text_boundary[np.searchsorted(char_offsets, text_offsets)] = True
    is_word_start = np.pad(run_start_mask(char_classes), (0, 2)) | is_text_boundary

    # Split off the last whitespace character before a word. If it is a space, it joins that word.
    is_space = char_classes == _SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-2]
    )
    is_word_start[last_spaces] = True
    is_word_start[last_spaces[lead_bytes[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(is_word_start & (lead_bytes == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[
                (lead_bytes[matches + i] == letter) & ~is_text_boundary[matches + i]
            ]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return char_offsets[is_word_start[:-2]]


def _char_start_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each character in UTF-8 data."""
    return np.flatnonzero(data & 0xC0 != 0x80)
