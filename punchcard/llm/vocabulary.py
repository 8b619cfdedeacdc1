"""Load byte-level BPE vocabularies from published tokenizer files."""

import base64
import json
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, and merges as ``(left, right, merged)`` ids in rank order.

    ``whole_words`` lists the ids that no merge produces. They are used only when an entire word
    matches the token exactly.
    """

    tokens: Sequence[bytes | None]
    merges: Sequence[tuple[int, int, int]]
    whole_words: Sequence[int] = ()

    def __post_init__(self):
        known_ids = {
            index
            for index, token in enumerate(self.tokens)
            if token and len(token) == 1
        }
        if len(known_ids) != 256:
            raise ValueError(
                "a byte-level vocabulary needs one token for each of the 256 bytes"
            )
        for left, right, merged in self.merges:
            if left not in known_ids or right not in known_ids or merged in known_ids:
                raise ValueError(
                    f"the merge that makes token {merged} is out of rank order"
                )
            known_ids.add(merged)


def get_tokenizer_path(name: str) -> Path:
    """Return a file's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def read_rank_file(path: str | os.PathLike) -> Vocabulary:
    """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return vocabulary_from_ranks(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def vocabulary_from_ranks(ranks: Mapping[bytes, int]) -> Vocabulary:
    """Build a vocabulary in which adjacent tokens merge if their concatenation has a rank.

    Wherever a token is produced, its bytes go through the same merges as they would in isolation.
    Only one pair can therefore produce it: the last two parts left when it is encoded on its own.
    """
    merges, whole_words = [], []
    for token in sorted(ranks, key=ranks.get):
        parts = [token[index : index + 1] for index in range(len(token))]
        while len(parts) > 2:
            pair_ranks = (ranks.get(left + right) for left, right in pairwise(parts))
            candidates = [
                (rank, index)
                for index, rank in enumerate(pair_ranks)
                if rank is not None
            ]
            if not candidates:
                whole_words.append(ranks[token])
                break
            _, index = min(candidates)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        if len(parts) == 2:
            merges.append((ranks[parts[0]], ranks[parts[1]], ranks[token]))
    return Vocabulary(_tokens_by_id(ranks), merges, whole_words)


def read_tokenizer_json(path: str | os.PathLike) -> Vocabulary:
    """Read a plain byte-level BPE ``tokenizers`` file, treating special tokens as ordinary text."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        spec.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file stores visible Latin-1 bytes as is and maps the rest to code points from U+0100.
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    byte_decoder = {0x100 + index: byte for index, byte in enumerate(escaped_bytes)}
    ids = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        _tokens_by_id(
            {
                token.translate(byte_decoder).encode("latin-1"): ids[token]
                for token in ids
            }
        ),
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
    )


def _tokens_by_id(ids: Mapping[bytes, int]) -> list[bytes | None]:
    tokens = {index: token for token, index in ids.items()}
    return [tokens.get(index) for index in range(max(tokens, default=-1) + 1)]
