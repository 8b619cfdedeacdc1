"""Extract articles from web pages by inferring each host's template from its pages.

The method follows Arasu and Garcia-Molina (2003). A token's occurrence vector holds its count on
each page of a host. Tokens generated by the same part of a template have equal vectors, and so
form an equivalence class. Frequent classes whose tokens are consistently ordered and nested make up
the template; the gaps between their tokens are the slots that vary from page to page.

Each vector is stored as an additive hash, so every page contributes while a host of any size
reduces to partial sums. No task needs to hold more of a host than its template.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    lower,
    regexp_extract,
    size,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from punchcard.llm.arrays import rebatch_by_text_size
from punchcard.llm.documents import text_or_empty, configure_arrow_batch_size
from punchcard.llm.html_page import Page, read_page
from punchcard.llm.html_slots import Template, extract_main_text
from punchcard.operators.joins import broadcast_if_small
from punchcard.session import enable_skew_join_optimization
from punchcard.sources.storage import stage

MIN_PAGES = 2
MIN_SHARE = 0.1

_PAGE_TOKEN = 0
_ENTRY_BYTES = 56
_OCCURRENCE_ARROW_TYPE = pa.struct(
    {"token": pa.int64(), "is_text": pa.bool_()}
    | dict.fromkeys(("times", "place", "prose"), pa.int64())
)
_OCCURRENCES_SCHEMA = "array<struct<token: long, is_text: boolean, times: long, place: long, prose: long>>"


def infer_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Infer the ``template`` shared by each ``host``'s pages and return a materialized table.

    An equivalence class must occur on at least ``min_pages`` pages and a ``min_share`` fraction of
    the host's pages, which bounds template size relative to the average page. It must also include
    markup: a sentence quoted by many articles has its own vector and is still treated as content.

    Pages without a host are excluded, null html is treated as an empty page, and duplicate rows are
    counted separately. Empty input returns no templates.
    """
    enable_skew_join_optimization(pages.sparkSession)
    configure_arrow_batch_size(pages.sparkSession)

    def tokenize_pages(batches):
        for batch in rebatch_by_text_size(batches, column="html"):
            html_docs = batch["html"].to_pylist()
            occurrences = [
                _count_token_occurrences(read_page(html)) for html in html_docs
            ]
            yield pa.record_batch(
                {
                    "host": batch["host"],
                    "page": [
                        xxh3_64_intdigest(html.encode()) >> 1 for html in html_docs
                    ],
                    "tokens": pa.array(occurrences, pa.list_(_OCCURRENCE_ARROW_TYPE)),
                }
            )

    token_stats = stage(
        _prepare_pages(pages)
        .select("host", "html")
        .where("host <> ''")
        .mapInArrow(
            tokenize_pages, f"host string, page long, tokens {_OCCURRENCES_SCHEMA}"
        )
        .select("host", "page", inline("tokens"))
        .groupBy("host", "token", "is_text")
        .agg(
            count("*").alias("pages"),
            xxhash64(count("*"), F.sum(F.hash("page", "times"))).alias("vector"),
            F.sum("place").alias("place"),
            F.sum("prose").alias("prose"),
        )
        .where(col("pages") >= min_pages)
    )
    host_page_counts = token_stats.where(col("token") == _PAGE_TOKEN).selectExpr(
        "host", "pages AS host_pages"
    )
    template_entry = struct(
        expr("place / pages AS place"),
        "token",
        "vector",
        expr("prose / pages AS prose"),
    )
    return stage(
        token_stats.join(host_page_counts, "host")
        .where(col("pages") >= min_share * col("host_pages"))
        .withColumn(
            "only_text", F.min("is_text").over(Window.partitionBy("host", "vector"))
        )
        .where("NOT only_text")
        .groupBy("host")
        .agg(sort_array(collect_list(template_entry)).alias("template"))
    )


def extract_articles(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for every row, including duplicates.

    The text is the article's blocks in document order, with HTML entities decoded and whitespace
    collapsed. Static template text and slots surrounding the article are excluded.
    ``templates`` may come from an earlier crawl; by default they are inferred from ``pages``. A
    page with a null URL, or the only page of its host, is extracted from its own structure, with
    ``has_template`` set to false. Null or empty html yields empty text, and empty input returns no
    rows. Other columns are ignored.
    """
    enable_skew_join_optimization(pages.sparkSession)
    configure_arrow_batch_size(pages.sparkSession)
    templates = infer_templates(pages) if templates is None else templates

    def extract_from_batches(batches):
        for batch in rebatch_by_text_size(batches, column="html"):
            hosts = batch["host"].to_pylist()
            entries_by_host = dict(zip(hosts, batch["template"]))
            templates_by_host = {
                host: Template.of(entries.as_py() or [])
                for host, entries in entries_by_host.items()
            }
            texts = [
                extract_main_text(read_page(html), templates_by_host[host])
                for host, html in zip(hosts, batch["html"].to_pylist())
            ]
            articles = batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )
            yield articles.append_column("has_template", batch["template"].is_valid())

    template_bytes = _ENTRY_BYTES * (size("template") + 2)
    return (
        _prepare_pages(pages)
        .join(broadcast_if_small(templates, template_bytes), "host", "left")
        .mapInArrow(
            extract_from_batches,
            "page_id bigint, url string, text string, has_template boolean",
        )
    )


def _prepare_pages(pages: DataFrame) -> DataFrame:
    host = regexp_extract(
        text_or_empty("url"), r"^\s*(?:[\w+.-]*:?//)?(?:[^/@]*@)?([^/:?#]*)", 1
    )
    return pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        lower(host).alias("host"),
        text_or_empty("html").alias("html"),
    )


def _count_token_occurrences(page: Page) -> list[tuple]:
    """Return each token's occurrence count, first offset and directly contained prose length."""
    occurrences_by_token = defaultdict(list)
    for element in page.elements:
        occurrences_by_token[element.token, False].append(
            (element.start, sum(b.prose for b in element.blocks))
        )
    for block in page.blocks:
        occurrences_by_token[block.token, True].append((block.start, 0))
    return [
        (
            *token_key,
            len(occurrences),
            occurrences[0][0],
            sum(length for _, length in occurrences),
        )
        for token_key, occurrences in occurrences_by_token.items()
    ]
