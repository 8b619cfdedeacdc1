"""Small synthetic corpora covering edge cases found in real data."""

import random
import re

import pyarrow.parquet as pq

from punchcard.sources.literals import literal_table

# Extra columns whose names collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "text_hash",
    "size",
    "node",
    "ids",
    "length",
    "start",
    "spans",
    "count",
    "found",
    "row",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n_words):
    """Generate synthetic text in which about 30% of the words are English stop words."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ra si to ve zu ñé ßü".split()
    return " ".join(
        (
            rng.choice(["the", "of", "and", "a", "is"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )


def replace_words(text, seed, n_replacements):
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"new{rng.randrange(5)}"
    return " ".join(words)


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "Word"),
    (5, "wORD"),
    (6, prose(1, 120)),
    (6, prose(1, 120)),
    (7, prose(2, 120)),
    (7, prose(3, 120)),
    (None, prose(2, 120)),
    (None, prose(4, 120)),
    (None, None),
    (-(2**63), "naïve café 日本語 🎉\x00 it's\r\n\r\n  done  "),
    (2**63 - 1, prose(5, 60_000)),
    (8, "x" * 300_000),
    (9, "again " * 3000),
]


def documents(spark, rows, n_partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` rows, adding ``n_chars`` and conflicting columns."""
    extended_rows = [
        (*row, None if row[1] is None else len(row[1]), *CONFLICTING_COLUMNS)
        for row in rows
    ]
    extra_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    df = literal_table(
        spark, extended_rows, f"doc_id bigint, text string, n_chars bigint, {extra_ddl}"
    )
    return df.repartition(n_partitions)


def stored(folder, name, *columns):
    """Read the given columns of a Parquet table as a list of tuples."""
    table = pq.read_table(folder / f"{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def collect_sorted_rows(df, *columns):
    """Collect the given columns as tuples, sorted by ``repr`` to handle nulls and mixed types."""
    return sort_rows(zip(*df.select(*columns).toArrow().to_pydict().values()))


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def assert_extra_columns_preserved(result_df, docs_df):
    assert result_df.columns == docs_df.columns
    assert set(collect_sorted_rows(result_df, *CONFLICTING_COLUMNS)) <= {
        CONFLICTING_COLUMNS
    }
    assert result_df.where("NOT n_chars <=> length(text)").isEmpty()
