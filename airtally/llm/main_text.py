"""Main text extraction from web pages, using a wrapper inferred from each host's pages.

Each task aligns its pages into one partial wrapper per host. Only the partial wrappers are
shuffled, and they are merged in two stages so that even very large hosts are spread across the
cluster. Each page is then matched against its host's wrapper to find the article's slots.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm import wrappers
from airtally.llm.article_slots import extract_article_blocks
from airtally.llm.html_tokens import parse_page
from airtally.llm.tables import StoredTable, store, temp_column_name, sanitize_text
from airtally.llm.tasks import map_rows, make_row_udf
from airtally.llm.templates import Template
from airtally.llm.terms import Term
from airtally.llm.urls import extract_host

_WRAPPER_SCHEMA = "host string, wrapper binary"
_NUM_SALT_BUCKETS = 256
_MAX_PAGES_IN_MEMORY = 2000
_MAX_CHARS_IN_MEMORY = 8_000_000

# Well below the fraction of pages at which a text block counts as part of the template.
_COMMON_TERM_FRACTION = 0.1


def infer_wrappers(pages: DataFrame, max_terms: int = 2000) -> StoredTable:
    """Infer one ``wrapper`` per ``host`` by generalising all its pages; see :mod:`.wrappers`.

    A wrapper keeps every term found on at least 10% of the pages, plus rarer terms up to a total
    of ``max_terms``. Pruned terms still count towards the weight of their enclosing terms, and
    their content is classified separately for each page.
    """
    host_pages = pages.select(
        extract_host().alias("host"), sanitize_text("html")
    ).filter("host != ''")
    partial_wrappers = map_rows(
        host_pages, partial(_align_pages, max_terms), _WRAPPER_SCHEMA
    )
    for partition_keys in (
        ["host", F.pmod(F.xxhash64("wrapper"), _NUM_SALT_BUCKETS)],
        ["host"],
    ):
        repartitioned = partial_wrappers.repartition(
            *partition_keys
        ).sortWithinPartitions("host", "wrapper")
        partial_wrappers = map_rows(
            repartitioned, partial(_align_wrappers, max_terms), _WRAPPER_SCHEMA
        )
    return store(partial_wrappers)


def with_main_text(
    pages: DataFrame, host_wrappers: StoredTable | None = None
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks, in order, joined by single spaces.

    Menus, headers, footers, sidebars, notices, ads, forms and user comments are excluded. Pages
    without an article, including null or empty pages, get an empty string. A page whose ``url``
    is null or has no host is used as its own wrapper. The row count is unchanged. By default,
    ``host_wrappers`` is inferred from ``pages``.
    """
    host_col = temp_column_name()
    wrapper_col = temp_column_name()
    wrapper_lookup = (
        (host_wrappers or infer_wrappers(pages)).for_join().toDF(host_col, wrapper_col)
    )
    extract_udf = make_row_udf(extract_main_text, "string")
    joined = pages.join(wrapper_lookup, extract_host() == F.col(host_col), "left")
    return joined.withColumn(
        "text", extract_udf(sanitize_text("html"), wrapper_col)
    ).drop(host_col, wrapper_col)


def extract_main_text(html: str, wrapper: bytes | None = None) -> str:
    """Extract a page's main text, using its host's serialised wrapper if provided."""
    return " ".join(
        extract_article_blocks(
            parse_page(html), _load_template(wrapper) if wrapper else None
        )
    )


def _align_pages(
    max_terms: int, pages: Iterator[tuple[str, str]]
) -> Iterator[tuple[str, bytes]]:
    wrappers_by_host: dict[str, Term] = {}
    seen_pages, char_count = set(), 0

    def serialize_wrappers() -> list[tuple[str, bytes]]:
        return [
            (h, wrappers.to_bytes(_prune(w, max_terms)))
            for h, w in wrappers_by_host.items()
        ]

    for host, html in pages:
        page = parse_page(html)
        # Skip duplicate pages: they add no evidence about which text belongs to the template.
        if (host, page.digest) not in seen_pages:
            seen_pages.add((host, page.digest))
            wrappers_by_host[host] = (
                wrappers.generalise(wrappers_by_host[host], page)
                if host in wrappers_by_host
                else page
            )
            char_count += len(html)
        if (
            len(seen_pages) >= _MAX_PAGES_IN_MEMORY
            or char_count >= _MAX_CHARS_IN_MEMORY
        ):
            yield from serialize_wrappers()
            wrappers_by_host, seen_pages, char_count = {}, set(), 0
    yield from serialize_wrappers()


def _align_wrappers(
    max_terms: int, sorted_rows: Iterator[tuple[str, bytes]]
) -> Iterator[tuple[str, bytes]]:
    for host, host_rows in groupby(sorted_rows, itemgetter(0)):
        wrapper = wrappers.from_bytes(next(host_rows)[1])
        for _, wrapper_bytes in host_rows:
            _prune(
                wrappers.generalise(wrapper, wrappers.from_bytes(wrapper_bytes)),
                max_terms,
            )
        yield host, wrappers.to_bytes(wrapper)


def _prune(wrapper: Term, max_terms: int) -> Term:
    return wrappers.prune(wrapper, max_terms, _COMMON_TERM_FRACTION)


@lru_cache(maxsize=128)
def _load_template(wrapper: bytes) -> Template:
    return Template(wrappers.from_bytes(wrapper))
