"""Main-text extraction from web pages using per-host wrapper induction.

Each task aggregates its pages into one partial wrapper per host. These are merged in two stages, so
a hot host is spread across all tasks and only wrappers are shuffled. Each page is then matched
against its host's wrapper, which classifies each slot as constant across pages, mostly links, or
variable text. The article is the part of the page where the variable text is concentrated.

A null or empty page yields an empty text. Pages whose URL is null or has no host are treated as one
site. If a host has only one distinct page, extraction relies on markup and text length alone.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.llm.articles import extract_article_text
from pulsemill.llm.markup import parse_page
from pulsemill.llm.shards import fits_broadcast
from pulsemill.llm.tasks import (
    Batches,
    rows_to_batch,
    map_batches,
    readable_text,
    rows_in,
)
from pulsemill.llm.wrappers import Pattern, empty_wrapper
from pulsemill.operators.joins import lookup_join
from pulsemill.session import checkpointed

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
_MAX_BUFFERED_WRAPPERS = 256
_MERGE_SALT_BUCKETS = 64

_WRAPPER_SCHEMA = pa.schema([("host", pa.string()), ("wrapper", pa.string())])
_EXTRACTED_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.binary()),
        ("text", pa.string()),
        ("n_chars", pa.int64()),
    ]
)


def _extract_host() -> Column:
    return F.lower(F.regexp_extract(readable_text("url"), _HOST_PATTERN, 1)).alias(
        "host"
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` per ``host``, serialised for :meth:`Pattern.from_json`."""
    host_pages = pages.select(_extract_host(), readable_text("html").alias("html"))
    wrappers = map_batches(host_pages, _infer_partial_wrappers, _WRAPPER_SCHEMA)
    for salt in ([F.pmod(F.xxhash64("wrapper"), F.lit(_MERGE_SALT_BUCKETS))], []):
        sorted_df = wrappers.repartition("host", *salt).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = map_batches(sorted_df, _merge_partial_wrappers, _WRAPPER_SCHEMA)
    return wrappers


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each input row.

    Blocks are in page order, joined by two line feeds. ``wrappers`` may come from an earlier crawl;
    by default they are inferred from ``pages``. Pages are shuffled only if the wrappers are too
    large to broadcast.
    """
    wrappers = checkpointed(infer_wrappers(pages)) if wrappers is None else wrappers
    host_pages = pages.select(
        _extract_host(),
        F.col("page_id").cast("long"),
        F.col("url").cast("binary"),
        readable_text("html").alias("html"),
    )
    if fits_broadcast(wrappers, "wrapper"):
        host_pages = host_pages.join(F.broadcast(wrappers), "host", "left")
    else:
        host_pages = lookup_join(host_pages, wrappers, "host", "left")
    texts = map_batches(
        host_pages.drop("host"), _extract_text_batches, _EXTRACTED_SCHEMA
    )
    return texts.withColumn("url", F.col("url").cast("string"))


def _serialise_wrappers(wrappers: Iterable[tuple[str, Pattern]]) -> Batches:
    for chunk in batched(wrappers, _MAX_BUFFERED_WRAPPERS):
        yield rows_to_batch(
            [(host, wrapper.to_json()) for host, wrapper in chunk], _WRAPPER_SCHEMA
        )


def _infer_partial_wrappers(batches: Batches) -> Batches:
    wrappers: dict[str, Pattern] = {}
    for host, html in chain.from_iterable(map(rows_in, batches)):
        if host not in wrappers:
            if len(wrappers) == _MAX_BUFFERED_WRAPPERS:
                yield from _serialise_wrappers(wrappers.items())
                wrappers.clear()
            wrappers[host] = empty_wrapper()
        wrappers[host].generalise(Pattern.of(parse_page(html)))
    yield from _serialise_wrappers(wrappers.items())


def _merge_partial_wrappers(batches: Batches) -> Batches:
    def merge_by_host() -> Iterator[tuple[str, Pattern]]:
        for host, rows in groupby(
            chain.from_iterable(map(rows_in, batches)), itemgetter(0)
        ):
            wrapper = empty_wrapper()
            for _, serialised in rows:
                wrapper.generalise(Pattern.from_json(serialised))
            yield host, wrapper

    return _serialise_wrappers(merge_by_host())


def _extract_text_batches(batches: Batches) -> Batches:
    load_wrapper = lru_cache(_MAX_BUFFERED_WRAPPERS)(Pattern.from_json)

    def extract(
        page_id: int | None, url: bytes | None, html: str, serialised: str | None
    ) -> tuple:
        text = extract_article_text(
            html, load_wrapper(serialised) if serialised else empty_wrapper()
        )
        return page_id, url, text, len(text)

    for batch in batches:
        for rows in batched(rows_in(batch), 1024):
            yield rows_to_batch([extract(*row) for row in rows], _EXTRACTED_SCHEMA)
