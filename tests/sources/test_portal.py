"""Tests for portal parsing and the dataset catalog, using synthetic pages."""

import re
from datetime import datetime

from beatlake.sources import catalog
from beatlake.sources.portal import PortalPage, build_catalog_from_pages
from beatlake.sources.queries import catalog_from_portal_pages
from beatlake.sources.tables import SCHEMAS
from tests.support.rows import column, make_df

EARLY = datetime(2020, 1, 1)
LATE = datetime(2021, 1, 1)


def result(name: str) -> str:
    link = f'<a class="browse2-result-name-link" href="/{name}">{name}</a>'
    return f'<div class="browse2-result" data-view-id="id-{name}">{link}</div>'


def make_export_menu_html(url: str) -> str:
    return f'<div id="export-flannel"><ul><li><a role="menuitem" href="{url}">csv</a></ul></div>'


def test_parses_html_like_a_browser():
    page = PortalPage(
        f"<!-- {result('comment')} --><script>show('{result('script')}')</script>"
        '<div class="browse2-results"><span class="browse2-result"></span>'
        "<DIV data-view-id=a class='new\nbrowse2-result'><div><br></div><a href=/topic>Topic</a>"
        "<a href='/x?a=1&amp;b' class='browse2-result-name-link wide'> <b>Caf&eacute;</b> log</a>"
        "<a class='browse2-result-name-link'>Second</a></div>"
        '<div class="browse2-result"><p>No link</div><a class="browse2-result-name-link">Late</a>'
    )
    assert page.results == [
        {"dataset": " Café log", "result_id": "a", "homepage_url": "/x?a=1&b"},
        {"dataset": None, "result_id": None, "homepage_url": None},
    ]


def test_extracts_download_links_only_from_export_menu():
    other_link = '<a role="menuitem" href="/start">Start</a>'
    assert PortalPage(
        other_link + make_export_menu_html("/all.csv") + other_link
    ).menu_links == ["/all.csv"]


def test_top_results_use_download_link_from_latest_fetch(spark):
    listing = "".join(map(result, "abcde"))
    pages = [
        (1, "Corvanth", "/search", EARLY, listing),
        (2, "Bel Tarrow", "/search", EARLY, listing),
        (3, "Corvanth", "/a", LATE, make_export_menu_html("new")),
        (4, "Corvanth", "/a", EARLY, make_export_menu_html("old")),
        (
            5,
            "Corvanth",
            "/b",
            EARLY,
            make_export_menu_html("replaced by a broken fetch"),
        ),
        (6, "Corvanth", "/b", EARLY, None),
    ]
    catalog_df = build_catalog_from_pages(
        make_df(spark, SCHEMAS["portal_pages"], pages)
    )
    assert sorted(catalog_df.collect()) == [
        (1, 1, "Corvanth", "a", "id-a", "/a", "new"),
        (1, 2, "Corvanth", "b", "id-b", "/b", None),
        (1, 3, "Corvanth", "c", "id-c", "/c", None),
        (1, 4, "Corvanth", "d", "id-d", "/d", None),
        (2, 1, "Bel Tarrow", "a", "id-a", "/a", "new"),
        (2, 2, "Bel Tarrow", "b", "id-b", "/b", None),
    ]


def test_manifests_preserve_special_characters_and_are_overwritten_per_city(
    spark, tmp_path
):
    def write_catalog(*datasets):
        catalog.store_catalog(
            make_df(spark, catalog.MANIFEST_SCHEMA, datasets), str(tmp_path)
        )

    title = ' Log, "new"\r\nand \\ old '
    write_catalog(("Arvenport", title), ("Bel Tarrow", "Withdrawn"))
    write_catalog(("Bel Tarrow", "Register"))
    manifests_df = catalog.read_manifests(spark, str(tmp_path / "csv"))
    assert column(manifests_df, "dataset") == [title, "Register"]
    assert column(spark.read.json(str(tmp_path / "json")), "dataset") == [
        title,
        "Register",
    ]
    assert len(list(tmp_path.glob("csv/city_slug=*/*.csv"))) == 2
