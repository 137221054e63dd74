"""Build the dataset catalog from saved pages of the cities' open data portals.

A search page lists results, each linking to a dataset page whose export menu contains the download
link. The pages are fetched separately by a crawler.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.operators.frames import repartition_small_scan
from beatlake.storage.scratch import materialize

# HTML attribute values that identify a search result, its title link, the export menu and the
# menu's entries.
RESULT_CLASS = "browse2-result"
TITLE_LINK_CLASS = "browse2-result-name-link"
EXPORT_MENU_ID = "export-flannel"
MENU_ENTRY_ROLE = "menuitem"

# Number of results at the top of a search page that are incident datasets.
RESULT_LIMITS_BY_CITY = {"Arvenport": 22, "Corvanth": 4}
DEFAULT_RESULT_LIMIT = 2

# The HTML elements that have no end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

PARSED_PAGE_SCHEMA = (
    "page_id bigint, city string, url string, fetched_at timestamp_ntz, download_url string, "
    "results array<struct<dataset string, result_id string, homepage_url string>>"
)


class PortalPage(HTMLParser):
    """Extracts the search results and download links from a page's HTML."""

    def __init__(self, html: str):
        super().__init__()
        self.results: list[dict] = []
        self.menu_links: list[str | None] = []
        self._open_tags: list[str] = []
        self._open_counts: Counter[str] = Counter()
        # Currently open results, title links and export menus, keyed by nesting depth.
        self._untitled: dict[int, dict] = {}
        self._titles: dict[int, list[dict]] = {}
        self._menus: set[int] = set()
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in reversed(attrs)}
        if self._menus and attributes.get("role") == MENU_ENTRY_ROLE:
            self.menu_links.append(attributes.get("href"))
        if tag in VOID_ELEMENTS:
            return

        depth = len(self._open_tags)
        self._open_tags.append(tag)
        self._open_counts[tag] += 1
        classes = attributes.get("class", "").split()
        if attributes.get("id") == EXPORT_MENU_ID:
            self._menus.add(depth)
        if tag == "div" and RESULT_CLASS in classes:
            result_id = attributes.get("data-view-id")
            self.results.append(
                {"dataset": None, "result_id": result_id, "homepage_url": None}
            )
            self._untitled[depth] = self.results[-1]
        elif tag == "a" and TITLE_LINK_CLASS in classes:
            self._titles[depth] = list(self._untitled.values())
            self._untitled.clear()
            for result in self._titles[depth]:
                result.update(dataset="", homepage_url=attributes.get("href"))

    def handle_endtag(self, tag: str) -> None:
        """Close the element and any unclosed descendants. Ignore unmatched end tags."""
        closed_tag = None
        while closed_tag != tag and self._open_counts[tag]:
            closed_tag = self._open_tags.pop()
            self._open_counts[closed_tag] -= 1
            depth = len(self._open_tags)
            self._untitled.pop(depth, None)
            self._titles.pop(depth, None)
            self._menus.discard(depth)

    def handle_data(self, data: str) -> None:
        for results in self._titles.values():
            if self._open_tags[-1] not in ("script", "style"):
                for result in results:
                    result["dataset"] += data


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with its parsed ``results`` and ``download_url``."""

    def parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parsed_pages = [PortalPage(html) for html in batch.pop("html").fillna("")]
            yield batch.assign(
                download_url=[
                    next(iter(page.menu_links), None) for page in parsed_pages
                ],
                results=[page.results for page in parsed_pages],
            )

    raw_pages = pages.select("page_id", "city", "url", "fetched_at", "html")
    return repartition_small_scan(raw_pages).mapInPandas(
        parse_batches, PARSED_PAGE_SCHEMA
    )


def build_catalog_from_pages(
    pages: DataFrame,
    result_limits: Mapping[str, int] = RESULT_LIMITS_BY_CITY,
    default_limit: int = DEFAULT_RESULT_LIMIT,
) -> DataFrame:
    """Return one row per top result of each search page, with its dataset's download URL.

    If a dataset page was fetched more than once, the latest fetch is used, even if it is broken.
    Each page is parsed once, and only the extracted fields are shuffled.
    """
    parsed_pages = materialize(parse_pages(pages), "parsed-pages")
    limit = F.coalesce(
        *(
            F.when(F.col("city") == city, count)
            for city, count in result_limits.items()
        ),
        F.lit(default_limit),
    )
    results = parsed_pages.select(
        "page_id",
        "city",
        F.posexplode(F.slice("results", 1, limit)).alias("index", "result"),
    ).select("page_id", (F.col("index") + 1).alias("position"), "city", "result.*")
    latest_fetch = F.max(F.struct("fetched_at", "page_id", "download_url"))
    links = parsed_pages.groupBy(F.col("url").alias("homepage_url")).agg(
        latest_fetch["download_url"].alias("download_url")
    )
    return results.join(links, "homepage_url", "left").select(
        *results.columns, "download_url"
    )
