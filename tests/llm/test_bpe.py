import base64
import hashlib
from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from punchcard.llm import bpe, bpe_words, queries, vocabulary
from punchcard.sources.literals import literal_table
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    collect_sorted_rows,
    stored,
)

EDGE_CASE_TEXTS = st.text("ab e'stl\n\r\t\x1c\x85\xa0 　é1²!日🎉", max_size=40)


def build_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=bpe_words.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def multilingual():
    path = vocabulary.get_tokenizer_path(queries.RANK_FILE)
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return vocabulary.read_rank_file(path), build_reference_encoder(ranks)


def test_arbitrary_text_matches_tiktoken_and_round_trips(multilingual):
    codec = bpe.BpeCodec(multilingual[0])
    reference_encode = multilingual[1]

    @settings(max_examples=60, deadline=None, derandomize=True)
    @given(st.lists(EDGE_CASE_TEXTS | st.text(st.characters(codec="utf-8"))))
    def check_encoding(texts):
        ids = codec.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == [reference_encode(text) for text in texts]
        assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]

    check_encoding()


def test_pretokenization_matches_split_pattern_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product(" \n'slre1é!", repeat=length)
    ]
    words, counts = bpe_words.pretokenize_texts(
        pa.array(texts), bpe_words.build_char_class_table()
    )
    matches = list(map(regex.compile(bpe_words.SPLIT_PATTERN).findall, texts))
    assert counts.tolist() == list(map(len, matches))
    assert words.to_pylist() == [
        word.encode() for text_matches in matches for word in text_matches
    ]


def test_unicode_character_encoding_matches_tiktoken(multilingual):
    code_points = (
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE0200),
        0x10FFFF,
    )
    texts = [f"{char}'s a{char} 1{char}" for char in map(chr, code_points)]
    actual = bpe.BpeCodec(multilingual[0]).encode(pa.array(texts)).to_pylist()
    assert [
        text for text, ids in zip(texts, actual) if ids != multilingual[1](text)
    ] == []


def test_vocabulary_token_encoding_matches_tiktoken(multilingual):
    texts = [token.decode(errors="ignore") for token in multilingual[0].tokens]
    actual = bpe.BpeCodec(multilingual[0]).encode(pa.array(texts)).to_pylist()
    assert actual == [multilingual[1](text) for text in texts]


def test_repeated_bytes_merge_left_to_right_and_unreachable_tokens_match_whole_words():
    tokens = [bytes([byte]) for byte in range(256)] + [b"aa", b"aaa", b"aaaa", b"xyz"]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["a" * length for length in range(12)] + ["xyz", "xyzz", "aaaxyz"]
    actual = (
        bpe.BpeCodec(vocabulary.vocabulary_from_ranks(ranks))
        .encode(pa.array(texts))
        .to_pylist()
    )
    assert actual == list(map(build_reference_encoder(ranks), texts))


def test_tokenizer_json_encoding_matches_huggingface():
    path = vocabulary.get_tokenizer_path(queries.PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    texts = [text or "" for _, text in EDGE_CASE_DOCS] + [
        "a<|endoftext|>b",
        "x \xa0 y\x1c \x85z  's",
    ]
    actual = (
        bpe.BpeCodec(vocabulary.read_tokenizer_json(path))
        .encode(pa.array(texts))
        .to_pylist()
    )
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        vocabulary.read_tokenizer_json(
            vocabulary.get_tokenizer_path("word_bpe_49k.json")
        )
    with pytest.raises(ValueError, match="256 bytes"):
        vocabulary.vocabulary_from_ranks({b"a": 0})


def test_edge_case_documents_round_trip(spark, multilingual):
    vocab, reference_encode = multilingual
    encoded_df = bpe.encode_documents(documents(spark, EDGE_CASE_DOCS), vocab)
    assert collect_sorted_rows(encoded_df, "doc_id", "ids") == sort_rows(
        (doc_id, reference_encode(text or "")) for doc_id, text in EDGE_CASE_DOCS
    )
    decoded = collect_sorted_rows(
        bpe.decode_documents(encoded_df, vocab), "doc_id", "decoded"
    )
    assert decoded == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCS
    )
    assert bpe.encode_documents(documents(spark, []), vocab).count() == 0


def test_invalid_token_ids_decode_to_null(spark, multilingual):
    rows = [(1, None), (2, [64, None]), (3, [-1]), (4, [10**6]), (5, []), (6, [64])]
    encoded_df = literal_table(spark, rows, "doc_id bigint, ids array<int>")
    decoded = dict(
        collect_sorted_rows(
            bpe.decode_documents(encoded_df, multilingual[0]), "doc_id", "decoded"
        )
    )
    assert decoded == {1: None, 2: None, 3: None, 4: None, 5: b"", 6: b"a"}


def test_token_digests_match_reference_on_stored_corpus(spark, data_dir, multilingual):
    def build_expected_row(doc_id, text):
        ids = multilingual[1](text)
        hash_inputs = (",".join(map(str, ids)), text)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    folder = data_dir / "sf0.01"
    expected = sort_rows(
        build_expected_row(*row)
        for row in stored(folder, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(queries.token_digests(spark, folder), "*") == expected
