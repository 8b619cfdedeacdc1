"""Write web pages to WARC archives and read them back, recovering from corrupt data.

Archives use Spark's built-in writer and reader, so they work on any file system that Spark
supports, and task retries do not leave duplicate files.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from punchcard.llm.arrays import BLOCK_BYTES, rebatch_by_text_size
from punchcard.llm.documents import text_or_empty, configure_arrow_batch_size
from punchcard.llm.warc_records import (
    CorruptRange,
    gzip_member,
    parse_archive,
    serialise_record,
    format_sha1_digest,
)
from punchcard.operators.joins import broadcast_if_small
from punchcard.session import enable_skew_join_optimization
from punchcard.sources.storage import change_extension, stage

ARCHIVE_BYTES = 32 << 20
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=timezone.utc)

# The standard WARC profile URI for a revisit record with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Spark's writer supports a custom file name prefix, but not a custom extension.
_OUTPUT_FILE_PREFIX = "warc-gz"
ARCHIVE_GLOB = f"{{*.warc,*.warc.gz,{_OUTPUT_FILE_PREFIX}-*.txt}}"

# The writer only splits files by line count, so each line gets an equal share of the archive size.
_LINES_PER_ARCHIVE = 32

_RECORDS_SCHEMA = (
    "archive string, offset bigint, length bigint, damage string, record_type string,"
    " record_id string, url string, page_id bigint, refers_to string, payload binary,"
    " payload_digest string, headers map<string, string>"
)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    revisit_from_bytes: int = 0,
    captured_at: datetime = UNKNOWN_TIME,
    archive_bytes: int = ARCHIVE_BYTES,
    standard_names: bool = False,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Each record is a separate gzip member. Identical payloads of at least ``revisit_from_bytes`` are
    deduplicated: the lowest page id becomes the response and the others become revisit records.
    Null html is written as an empty payload, a null URL as ``about:blank``, and null ids sort last.
    Rows with the same id and html share a record id. Other columns are ignored, and empty input
    produces an archive with no records.

    An archive exceeds ``archive_bytes`` by at most one record. By default, files keep their task
    output names, ``warc-gz-*.txt``, which :func:`read_archives` recognises. For tools that rely on
    the extension, set ``standard_names`` to rename each file to ``.warc.gz`` from the driver. On an
    object store, each rename is a copy.
    """
    enable_skew_join_optimization(pages_df.sparkSession)
    configure_arrow_batch_size(pages_df.sparkSession)
    payload = text_or_empty("html").cast("binary")
    captures_df = pages_df.select(
        col("page_id").cast("bigint"),
        text_or_empty("url").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    originals_df = stage(
        captures_df.where(length("payload") >= revisit_from_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialise_partition(batches):
        blocks = rebatch_by_text_size(batches, column="payload")
        members = (
            gzip_member(_build_record(date, **row))
            for b in blocks
            for row in b.to_pylist()
        )
        for bundle in _bundle_gzip_members(
            members, max(archive_bytes // _LINES_PER_ARCHIVE, 1)
        ):
            yield pa.record_batch(
                {"line": pa.array([_strip_trailing_zero_byte(bundle)], pa.binary())}
            )

    (
        captures_df.join(broadcast_if_small(originals_df, 128), "content", "left")
        .mapInArrow(serialise_partition, "line binary")
        .select(col("line").cast("string"))
        .write.option("maxRecordsPerFile", _LINES_PER_ARCHIVE)
        .option("mapreduce.output.basename", _OUTPUT_FILE_PREFIX)
        .text(output_dir, compression="none", lineSep="\0")
    )
    if standard_names:
        change_extension(pages_df.sparkSession, output_dir, ".txt", ".warc.gz")


def read_archives(
    spark: SparkSession, path: str, glob_pattern: str = ARCHIVE_GLOB
) -> DataFrame:
    """Read the archives under a path, returning one row per valid record or corrupt byte range.

    ``archive``, ``offset`` and ``length`` give each row's location. For a corrupt range, ``damage``
    names the failed check and the remaining columns are null. A valid record has its ``payload``,
    all ``headers``, and the most common headers as separate columns. ``payload_digest`` is the
    base32 SHA-1 computed from the payload; revisit records have no payload, so their declared
    digest is used instead. Each task loads whole archives into memory.
    """
    schema = StructType.fromDDL(_RECORDS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches):
        rows, buffered_bytes = [], 0
        for row in (row for batch in batches for row in _parse_archive_rows(batch)):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b"")) + 512
            if buffered_bytes >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    return files_df.select("path", "content").mapInArrow(parse_partition, schema)


def get_quarantined_gaps(records_df: DataFrame) -> DataFrame:
    """Return the corrupt byte ranges from the output of :func:`read_archives`."""
    return records_df.where("damage IS NOT NULL").select(
        "archive", "offset", "length", "damage"
    )


def resolve_revisits(records_df: DataFrame, *response_cols: str) -> DataFrame:
    """Add an ``original`` struct with the ``response_cols`` of the response each revisit refers to.

    The struct is null for non-revisit rows and for revisits whose response is missing. Any existing
    ``original`` column is replaced. The input is scanned several times, so materialise it first.
    """
    enable_skew_join_optimization(records_df.sparkSession)
    responses_df = records_df.where("record_type = 'response'")
    records_df = records_df.drop("original")
    revisits_df = records_df.where("refers_to IS NOT NULL")
    originals_df = stage(
        responses_df.select("record_id", struct(*response_cols))
        .toDF("refers_to", "original")
        .join(revisits_df.select("refers_to").distinct(), "refers_to", "left_semi")
        .dropDuplicates(["refers_to"])
    )
    resolved_df = revisits_df.join(originals_df, "refers_to", "left")
    return records_df.where("refers_to IS NULL").unionByName(
        resolved_df, allowMissingColumns=True
    )


def _build_record(
    date: str, page_id, url: str, payload: bytes, content: str, original
) -> bytes:
    is_revisit = original not in (None, page_id)
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, content),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=punctuation) or "about:blank",
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original, content) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return serialise_record(
        headers, http_header if is_revisit else http_header + payload
    )


def _record_id(page_id: int | None, content_hash: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{content_hash}').urn}>"


def _bundle_gzip_members(members: Iterable[bytes], max_bytes: int) -> Iterator[bytes]:
    """Concatenate gzip members into bundles of at most ``max_bytes``, one per output line.

    An oversized member gets its own bundle, followed by one empty member for each extra line's
    worth of bytes it uses. This padding stops at the end of the current archive.
    """
    bundle, line_count = bytearray(), 0
    for member in members:
        if bundle and len(bundle) + len(member) > max_bytes:
            line_count += 1
            padding_lines = min(
                (len(bundle) - 1) // max_bytes, -line_count % _LINES_PER_ARCHIVE
            )
            yield from [bytes(bundle), *[gzip_member(b"")] * padding_lines]
            bundle = bytearray()
            line_count = line_count + padding_lines
        bundle += member
    if bundle:
        yield bytes(bundle)


def _strip_trailing_zero_byte(bundle: bytes) -> bytes:
    """Strip the bundle's final zero byte, which the text writer restores as the line separator.

    That byte is the most significant byte of the last member's uncompressed size. It is non-zero
    for sizes of 16 MiB or more, so an empty member is appended first in that case.
    """
    return (bundle if bundle[-1] == 0 else bundle + gzip_member(b""))[:-1]


def _parse_archive_rows(files: pa.RecordBatch) -> Iterator[dict]:
    for path, content in zip(files["path"].to_pylist(), files["content"]):
        for entry in parse_archive(content.as_py()):
            location = {"archive": path, "offset": entry.offset, "length": entry.length}
            if isinstance(entry, CorruptRange):
                yield location | {"damage": entry.reason}
                continue
            headers, payload = entry.headers, entry.payload
            is_revisit = headers["warc-type"] == "revisit"
            digest = (
                headers.get("warc-payload-digest")
                if is_revisit
                else format_sha1_digest(payload)
            )
            yield location | {
                "record_type": headers["warc-type"],
                "record_id": headers["warc-record-id"],
                "url": headers.get("warc-target-uri"),
                "page_id": _parse_bigint(headers.get("page-id", "")),
                "refers_to": headers.get("warc-refers-to") if is_revisit else None,
                "payload": payload,
                "payload_digest": digest and digest.rpartition(":")[2],
                "headers": headers,
            }


def _parse_bigint(text: str) -> int | None:
    is_number = len(text) <= 20 and text.removeprefix("-").isdecimal()
    return int(text) if is_number and -(2**63) <= int(text) < 2**63 else None
