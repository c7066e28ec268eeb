"""Main text extraction from web pages, using a wrapper (page template) inferred from all pages of each host.

Each task aligns its input pages into one wrapper per host. These small partial wrappers are merged in
two stages, so no single task handles all of a skewed host and inference never shuffles pages. A second
pass joins each page to its host's wrapper and extracts the text from the article slots.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areapulse.llm.articles import extract_article_text
from areapulse.llm.frames import unique_column_names, materialise_lookup_table
from areapulse.llm.markup import parse_html
from areapulse.llm.tasks import prepare_workers
from areapulse.llm.wrappers import Wrapper, from_json, to_json
from areapulse.operators.joins import join_group_summary

_WRAPPER_SCHEMA = "host string, wrapper string"
_HOSTS_PER_BATCH = 200
_SALT_BUCKETS_PER_HOST = 256


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a JSON ``wrapper`` for each ``host`` in ``pages`` (``url``, ``html``), to persist or apply directly."""
    prepare_workers(pages.sparkSession)
    valid_pages = pages.select(_extract_host().alias("host"), "html").filter(
        "host != '' AND html != ''"
    )
    wrappers = valid_pages.mapInArrow(_align_pages, _WRAPPER_SCHEMA)
    for salt_buckets in (_SALT_BUCKETS_PER_HOST, 1):
        repartitioned = (
            wrappers.withColumn("lane", F.spark_partition_id() % salt_buckets)
            .repartition("host", "lane")
            .drop("lane")
        )
        wrappers = repartitioned.sortWithinPartitions("host", "wrapper").mapInArrow(
            _merge_wrappers, _WRAPPER_SCHEMA
        )
    return wrappers


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column with each page's article blocks in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed. If ``wrappers`` is
    omitted, they are inferred from ``pages``. A page is used as its own wrapper if its host has no
    wrapper, or if its URL is null or has no host.

    Null, empty or textless ``html`` yields an empty string; malformed markup is parsed best-effort.
    All rows are preserved, and duplicates get identical text. An existing ``text`` column is replaced.
    """
    prepare_workers(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(htmls: pa.Array, wrapper_jsons: pa.Array) -> pa.Array:
        parse_wrapper = lru_cache(_HOSTS_PER_BATCH)(from_json)
        texts = []
        for html, wrapper_json in zip(htmls, wrapper_jsons, strict=True):
            page = parse_html(html.as_py())
            texts.append(
                extract_article_text(
                    page,
                    (
                        parse_wrapper(wrapper_json.as_py())
                        if wrapper_json.is_valid
                        else Wrapper(page).root
                    ),
                )
            )
        return pa.array(texts, pa.string())

    host_col, wrapper_col = unique_column_names(pages, "host", "wrapper")
    wrappers = (infer_wrappers(pages) if wrappers is None else wrappers).select(
        "host", "wrapper"
    )
    joined = join_group_summary(
        pages.withColumn(host_col, _extract_host()),
        materialise_lookup_table(wrappers.toDF(host_col, wrapper_col)),
        [host_col],
        "left",
    )
    return joined.withColumn("text", extract("html", wrapper_col)).drop(
        host_col, wrapper_col
    )


def _extract_host() -> Column:
    return F.lower(F.regexp_extract("url", "://([^/?#]*)", 1))


def _to_record_batch(wrappers: Iterable[tuple[str, Wrapper]]) -> pa.RecordBatch:
    hosts, wrapper_jsons = zip(
        *((host, to_json(wrapper.root)) for host, wrapper in wrappers), strict=True
    )
    return pa.record_batch({"host": hosts, "wrapper": wrapper_jsons})


def _iter_host_values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    return (
        (host.as_py(), value.as_py())
        for batch in batches
        for host, value in zip(*batch.columns, strict=True)
    )


def _align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, Wrapper] = {}
    for host, html in _iter_host_values(batches):
        if host in wrappers:
            wrappers[host].generalise(parse_html(html))
            continue
        if len(wrappers) == _HOSTS_PER_BATCH:
            yield _to_record_batch(wrappers.items())
            wrappers.clear()
        wrappers[host] = Wrapper(parse_html(html))
    if wrappers:
        yield _to_record_batch(wrappers.items())


def _merge_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_by_host() -> Iterator[tuple[str, Wrapper]]:
        for host, rows in groupby(_iter_host_values(batches), key=lambda row: row[0]):
            wrapper = Wrapper(from_json(next(rows)[1]))
            for _, wrapper_json in rows:
                wrapper.generalise(from_json(wrapper_json))
            yield host, wrapper

    return map(_to_record_batch, batched(merge_by_host(), _HOSTS_PER_BATCH))
