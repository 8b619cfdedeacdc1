from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from punchcard.llm import pii, queries
from punchcard.llm.feistel import FeistelCipher
from punchcard.llm.vocabulary import get_tokenizer_path
from punchcard.sources.storage import stage
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    documents,
    replace_words,
    sort_rows,
    collect_sorted_rows,
    stored,
)
from tests.llm.test_packing import reference_chunks, validated_sequence_lengths
from tests.llm.test_suffix_dedup import reference_deduplicate_spans

KEY = "a key made up for the test"


def keyed_session(spark):
    session = spark.newSession()
    session.conf.set(queries.PSEUDONYM_KEY_CONF, KEY)
    return session


def test_each_stage_transforms_its_target_rows(spark, data_dir):
    session = keyed_session(spark)
    corpus_dir = data_dir / "sf0.01"
    high_quality_ids = {
        n for n, quality in stored(corpus_dir, "labels", "doc_id", "quality") if quality
    }
    texts = [
        text
        for n, text in stored(corpus_dir, "documents", "doc_id", "text")
        if n in high_quality_ids
    ]
    a, b, c, d, e = [
        t for t in texts if 1500 < len(t) < 3000 and not any(map(str.isdigit, t))
    ][:5]
    passage = " ".join(a.split()[20:90])
    # The card number is synthetic.
    rows = {
        101: a,
        102: b,
        103: "### ".join(c.split()),
        104: replace_words(b, 1, 2),
        105: f"{d}\n{passage}",
        106: f"{e} 4111111111111111",
    }
    source_df = docs_df = documents(session, [*rows.items(), *EDGE_CASE_DOCS])
    stage_outputs = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(session, docs_df, str(corpus_dir)))
        assert_extra_columns_preserved(docs_df, source_df)
        stage_outputs.append(
            dict(
                collect_sorted_rows(
                    docs_df.where("doc_id BETWEEN 100 AND 200"), "doc_id", "text"
                )
            )
        )

    del rows[103]
    assert stage_outputs[0] == rows
    del rows[104]
    assert stage_outputs[1] == rows
    rows[105] = f"{d}\n"
    assert stage_outputs[2] == rows
    card = stage_outputs[3][106].removeprefix(f"{e} ")
    assert (
        stage_outputs[3] == rows | {106: f"{e} {card}"}
        and card.isdigit()
        and card not in rows[106]
    )

    packed_df = corpus_pipeline.STAGES[-1][1](session, docs_df, str(corpus_dir))
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.PACKING_TOKENIZER)))
    chunks = sorted(
        collect_sorted_rows(packed_df.where("doc_id = 106"), "piece", "ids")
    )
    token_ids = np.frombuffer(
        b"".join(token_bytes for _, token_bytes in chunks), "<u4"
    ).tolist()
    assert (
        token_ids.pop() == queries.END_OF_DOCUMENT
        and tokenizer.decode(token_ids) == stage_outputs[3][106]
    )


def test_every_stage_handles_empty_input(spark, data_dir):
    session = keyed_session(spark)
    for _, transform in corpus_pipeline.STAGES:
        assert (
            transform(
                session, documents(session, []), str(data_dir / "sf0.001")
            ).count()
            == 0
        )


def test_release_requires_pseudonym_key(spark):
    with pytest.raises(LookupError, match="key for pseudonyms"):
        corpus_pipeline.run_for_release(spark, "never read")


def keep_group_representatives(rows):
    words_by_id = {doc_id: text.encode().lower().split() for doc_id, text in rows}
    shingle_sets = {
        n: {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for n, words in words_by_id.items()
    }
    groups = {n: n for n in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = {n: low if group == high else group for n, group in groups.items()}
    return [(doc_id, text) for doc_id, text in rows if groups[doc_id] == doc_id]


def test_end_to_end_run_matches_reference_stages(spark, data_dir):
    corpus_dir = data_dir / "sf0.001"
    passes_quality = dict(
        collect_sorted_rows(
            queries.quality_verdicts(spark, corpus_dir), "doc_id", "kept"
        )
    )
    rows = [
        row
        for row in stored(corpus_dir, "documents", "doc_id", "text")
        if passes_quality[row[0]]
    ]
    rows = reference_deduplicate_spans(keep_group_representatives(rows), 50)
    rows = [
        (doc_id, pii.pseudonymise_text(text, FeistelCipher(KEY.encode()))[0])
        for doc_id, text in rows
    ]

    packed_df = corpus_pipeline.run_for_release(keyed_session(spark), str(corpus_dir))
    assert collect_sorted_rows(packed_df, *packed_df.columns[:5]) == sort_rows(
        reference_chunks(rows)
    )
    assert 130 < len(rows) < 180
    assert np.mean(validated_sequence_lengths(packed_df)) > 0.97 * 1024
