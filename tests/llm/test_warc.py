import base64
import gzip
import hashlib
import random
import time
from itertools import accumulate

import pytest

from punchcard.llm import queries, warc
from punchcard.llm.warc_records import (
    CorruptRange,
    Record,
    gzip_member,
    parse_archive,
    serialise_record,
)
from punchcard.sources.literals import literal_table
from tests.llm.corpora import sort_rows, prose, collect_sorted_rows

PAGE_SCHEMA = (
    "page_id bigint, url string, html string, payload string, content int, original int"
)


def make_pages_df(spark, rows):
    return literal_table(
        spark, [(*row, "extra", 1, 2) for row in rows], PAGE_SCHEMA
    ).repartition(3)


def record(record_id):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:{record_id}>",
        "WARC-Date": "2020",
    }
    return serialise_record(
        headers, f"WARC/1.1\r\nnot a header\r\n\r\n{prose(record_id, 12)}".encode()
    )


def validated_blocks_and_gaps(archive):
    """Assert that parsed entries cover the archive contiguously and return its blocks and gaps."""
    entries = list(parse_archive(archive))
    assert [*(entry.offset for entry in entries), len(archive)] == [
        *accumulate((entry.length for entry in entries), initial=0)
    ]
    blocks = [entry.block for entry in entries if isinstance(entry, Record)]
    return blocks, [entry for entry in entries if isinstance(entry, CorruptRange)]


@pytest.mark.parametrize("pack", [bytes, gzip_member])
def test_corrupt_record_does_not_affect_other_records(pack):
    first, second, third = (pack(record(record_id)) for record_id in range(3))
    intact_blocks, intact_gaps = validated_blocks_and_gaps(first + second + third)
    assert len(intact_blocks) == 3 and not intact_gaps
    # Simulate corruption at every offset by flipping the byte or truncating the record there.
    for offset in range(len(second)):
        flipped = (
            second[:offset] + bytes([second[offset] ^ 0xFF]) + second[offset + 1 :]
        )
        for corrupted in (flipped, second[:offset]):
            blocks, gaps = validated_blocks_and_gaps(first + corrupted + third)
            assert blocks in (intact_blocks, intact_blocks[::2])
            if corrupted and len(blocks) == 2:
                assert [gap[:2] for gap in gaps] == [(len(first), len(corrupted))]


def test_gaps_report_failure_reason():
    # Simulate each type of corruption, with valid records in between.
    wrong_length = record(1).replace(b"Content-Length: ", b"Content-Length: 9")
    wrong_block = record(2).replace(b"not a", b"NOT A")
    parts = [b"junk", wrong_length, wrong_block, gzip_member(record(3))[:-1] + b"\7"]
    archive = b"".join(part + record(0) for part in parts) + gzip_member(record(4))[:-9]
    blocks, gaps = validated_blocks_and_gaps(archive)
    assert len(blocks) == 4
    assert [gap.reason for gap in gaps] == [
        "no version line",
        "no record end after the stated length",
        "block digest mismatch",
        "corrupt gzip member",
        "truncated gzip member",
    ]


@pytest.mark.parametrize(
    "line", [b"WARC/1.1\r\n", b"x: WARC/1.1\r\n", b" WARC/1.1\r\n"]
)
def test_repeated_version_lines_are_skipped_in_linear_time(line):
    # This synthetic input would take many minutes if the parser rescanned from every version line.
    start_time = time.process_time()
    blocks, gaps = validated_blocks_and_gaps(line * 100_000 + b"junk" + record(1))
    assert (len(blocks), len(gaps)) == (1, 1) and time.process_time() - start_time < 20


def test_parses_archive_compressed_as_single_gzip_member():
    entries = list(parse_archive(gzip.compress(record(0) + b"junk" + record(1))))
    assert [type(entry) for entry in entries] == [Record, CorruptRange, Record]


def test_pages_round_trip_through_standard_gzip(spark, tmp_path):
    rows = [
        (
            1,
            "http://a.example/x y\r\nWARC-Type: forged",
            "naïve 🎉\x00\r\n\r\nWARC/1.1\r\n",
        ),
        (None, None, None),
        (2**63 - 1, "http://a.example/", "a" * (17 << 20)),
    ]
    warc.write_archives(
        make_pages_df(spark, rows), str(tmp_path / "out"), standard_names=True
    )
    archives = list((tmp_path / "out").glob("[!._]*"))
    assert archives
    for archive in archives:
        assert archive.name.endswith(".warc.gz")
        assert gzip.decompress(archive.read_bytes())[:10] in (b"", b"WARC/1.1\r\n")
    assert collect_sorted_rows(
        warc.read_archives(spark, str(tmp_path)), "page_id", "url", "payload"
    ) == [
        (1, "http://a.example/x%20y%0D%0AWARC-Type:%20forged", rows[0][2].encode()),
        (2**63 - 1, "http://a.example/", rows[2][2].encode()),
        (None, "about:blank", b""),
    ]


def test_archives_are_split_by_size_and_readable_without_renaming(spark, tmp_path):
    rng, size_limit = random.Random(2), 64_000
    sizes = [rng.choice([10, 10, 10, 300, 5000, 20_000]) for _ in range(300)] + [
        200_000
    ]
    rows = [(n, "u", rng.randbytes(size).hex()) for n, size in enumerate(sizes)]
    warc.write_archives(
        make_pages_df(spark, rows), str(tmp_path / "out"), archive_bytes=size_limit
    )
    (tmp_path / "out" / "notes.txt").write_text("not an archive")

    records = warc.read_archives(spark, str(tmp_path)).collect()
    actual = sorted((row.page_id, bytes(row.payload)) for row in records)
    assert actual == [(n, html.encode()) for n, _, html in rows]
    archives = list((tmp_path / "out").glob("warc-gz-*.txt"))
    assert 3 < len(archives) < 3 * sum(sizes) / size_limit
    for archive in archives:
        lengths = [row.length for row in records if row.archive.endswith(archive.name)]
        assert archive.stat().st_size <= size_limit + max(lengths)
        assert gzip.decompress(archive.read_bytes()).count(b"WARC/1.1\r\n") == len(
            lengths
        )


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spread_out, tmp_path):
    rows = [(n, "u", "hot") for n in range(20, 320)]
    rows += [
        (5, "u", None),
        (4, "u", ""),
        (6, "u", "é"),
        (6, "u", "é"),
        (None, "u", "é"),
    ]
    make_pages_df(spread_out, rows).write.parquet(str(tmp_path / "pages.parquet"))
    min_page_ids = {b"hot": 20, b"": 4, "é".encode(): 6}

    def make_expected_row(page_id, _, html):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None)
            if page_id == min_page_ids[payload]
            else ("revisit", min_page_ids[payload])
        )
        return page_id, len(payload), digest, *type_and_ref

    actual = collect_sorted_rows(queries.archived_pages(spread_out, tmp_path), "*")
    assert actual == sort_rows(make_expected_row(*row) for row in rows)


def test_small_payloads_can_be_exempt_from_revisits(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    warc.write_archives(
        make_pages_df(spark, rows), str(tmp_path / "out"), revisit_from_bytes=3
    )
    revisits_df = warc.read_archives(spark, str(tmp_path)).where(
        "record_type = 'revisit'"
    )
    assert collect_sorted_rows(revisits_df, "page_id") == [(4,)]


def test_recovers_valid_records_and_quarantines_corrupt_ranges(spark, tmp_path):
    members = [gzip_member(record(record_id)) for record_id in range(3)]
    # Simulate corruption by truncating the second gzip member.
    (tmp_path / "torn.warc.gz").write_bytes(members[0] + members[1][:40] + members[2])
    (tmp_path / "plain.warc").write_bytes(record(3))
    (tmp_path / "empty.warc").write_bytes(b"")
    records_df = warc.read_archives(spark, str(tmp_path))
    assert collect_sorted_rows(records_df, "record_id") == [
        ("<urn:0>",),
        ("<urn:2>",),
        ("<urn:3>",),
        (None,),
    ]
    [gap] = warc.get_quarantined_gaps(records_df).collect()
    assert (gap.archive[-12:], gap.offset, gap.length) == (
        "torn.warc.gz",
        len(members[0]),
        40,
    )


def test_handles_rerun_on_same_target_and_column_named_original(spark, tmp_path):
    make_pages_df(spark, [(1, "u", "a"), (2, "u", "a")]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    for _ in range(2):
        archived_df = queries.archived_pages(spark, tmp_path, tmp_path / "out")
        assert collect_sorted_rows(archived_df, "page_id", "refers_to") == [
            (1, None),
            (2, 1),
        ]
    records_df = warc.read_archives(spark, str(tmp_path / "out")).selectExpr(
        "*", "7 AS original"
    )
    resolved_df = warc.resolve_revisits(records_df, "page_id")
    assert collect_sorted_rows(resolved_df, "original.page_id") == [
        (1,),
        (1,),
        (None,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, tmp_path).count() == 0
