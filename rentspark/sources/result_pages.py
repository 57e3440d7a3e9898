"""Parsers for the result pages of all three portals and the offers listed on them.

An entry is one listed element of an OK page, and a sighting is an entry with an integer id. These functions support
batch and streaming DataFrames. Responses are only deduplicated on request, since most callers select distinct offers.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrays_zip,
    col,
    explode_outer,
    flatten,
    posexplode,
    posexplode_outer,
    size,
    split,
    when,
)

from rentspark.functions.columns import first_matching_label
from rentspark.functions.json_values import (
    json_integer,
    json_text,
    object_schema,
    object_array_schema,
)
from rentspark.functions.numbers import integer
from rentspark.functions.text import mentions_swap
from rentspark.operators.html import ExtractionRule, extract_html
from rentspark.operators.json_documents import with_tokens
from rentspark.operators.links import is_within_domain, resolve_links
from rentspark.schemas import JSON_PORTALS, PORTAL_A, PORTAL_C, PORTALS
from rentspark.sources import portal_c
from rentspark.sources.tables import deduplicate_responses, filter_ok_responses

_PAGE_COLUMNS = ("fetch_id", "run_id", "site", "fetched_at")

_JSON_PAGE_LAYOUT = object_schema(
    _embedded=object_schema(offers=object_array_schema("offer_id", "offer_title")),
    markers=object_array_schema(objects=object_array_schema("id")),
)

_CARD_SELECTOR = "div.listitem_wrap"
_CARD_ID_RULES = {"ids": ExtractionRule(_CARD_SELECTOR, "@data-estateid", many=True)}
_CARD_LINK_RULES = {
    **_CARD_ID_RULES,
    "declared_ids": ExtractionRule("input#estateIds", "@value"),
    "cards": ExtractionRule(
        _CARD_SELECTOR,
        {"href": ExtractionRule("div.listitem > a[href]", "@href")},
        many=True,
    ),
}
_PAGER_LINK_RULES = {"hrefs": ExtractionRule("div.pager a", "@href", many=True)}


def extract_entries(
    list_pages: DataFrame,
    sites: Sequence[str] = PORTALS,
    *,
    once: bool = False,
    keep_empty_pages: bool = False,
) -> DataFrame:
    """Return one row per entry: its page's fetch_id, run_id, site, fetched_at, and pos, raw_id, offer_id, title, is_swap.

    If `once` is set, pages are deduplicated by fetch_id. If `keep_empty_pages` is set, a page without entries
    produces one row with a null pos.
    """
    pages = _extract_listed_ids(list_pages, sites)
    explode = posexplode_outer if keep_empty_pages else posexplode
    is_html = col("site") == PORTAL_C
    return (
        (deduplicate_responses(pages) if once else pages)
        .select(
            *_PAGE_COLUMNS, explode(arrays_zip("ids", "titles")).alias("pos", "entry")
        )
        .select(
            *_PAGE_COLUMNS,
            "pos",
            when(is_html, col("entry.ids"))
            .otherwise(json_text("entry.ids"))
            .alias("raw_id"),
            when(is_html, integer("entry.ids"))
            .otherwise(json_integer("entry.ids"))
            .alias("offer_id"),
            json_text("entry.titles").alias("title"),
        )
        .withColumn("is_swap", mentions_swap("title"))
    )


def extract_sightings(
    list_pages: DataFrame, sites: Sequence[str] = PORTALS, *, once: bool = False
) -> DataFrame:
    """Return the rows of `extract_entries` that have an integer id."""
    return extract_entries(list_pages, sites, once=once).filter(
        col("offer_id").isNotNull()
    )


def get_request_candidates(
    list_pages: DataFrame, sites: Sequence[str] = JSON_PORTALS
) -> DataFrame:
    """Return the sightings eligible for a detail request. On portal A they need a title that mentions no swap."""
    return extract_sightings(list_pages, sites).filter(
        (col("site") != PORTAL_A) | ~col("is_swap")
    )


def parse_card_pages(list_pages: DataFrame) -> DataFrame:
    """Parse the OK HTML result pages, adding the `card_ids` and `hrefs` of their cards and a completeness `verdict`.

    A page declares its ids up front and lazy-loads the cards on scroll, so it is complete only if the counts match.
    """
    verdicts = {
        "no_ids": col("declared").isNull(),
        "complete": col("declared") == col("cards"),
    }
    return (
        _parse_html_pages(list_pages, _CARD_LINK_RULES)
        .withColumn("declared", array_size(split("page.declared_ids", ",")))
        .withColumn("cards", size("page.cards"))
        .withColumns({"card_ids": col("page.ids"), "hrefs": col("page.cards.href")})
        .withColumn("verdict", first_matching_label(verdicts, otherwise="incomplete"))
        .drop("page")
    )


def extract_card_links(pages: DataFrame) -> DataFrame:
    """Explode `parse_card_pages` output to one row per card: pos, card_id, href, absolute link, host and allowed."""
    cards = pages.select(
        "*", posexplode(arrays_zip("card_ids", "hrefs")).alias("pos", "card")
    )
    cards = cards.withColumns(
        {"card_id": col("card.card_ids"), "href": col("card.hrefs")}
    )
    cards = cards.drop("card", "card_ids", "hrefs")
    return resolve_links(cards, "url", "href").withColumn(
        "allowed", is_within_domain(col("host"), portal_c.DOMAIN)
    )


def extract_pager_links(list_pages: DataFrame) -> DataFrame:
    """Return one row (run_id, url, link) per pagination link; a page without any gets a null link."""
    hrefs = _parse_html_pages(list_pages, _PAGER_LINK_RULES).select(
        "run_id", "url", explode_outer("page.hrefs").alias("href")
    )
    return resolve_links(hrefs, "url", "href").select("run_id", "url", "link")


def _parse_html_pages(
    list_pages: DataFrame, rules: dict[str, ExtractionRule]
) -> DataFrame:
    return extract_html(filter_ok_responses(list_pages, PORTAL_C), "body", rules)


def _extract_listed_ids(list_pages: DataFrame, sites: Sequence[str]) -> DataFrame:
    """Return one row per OK page with the arrays `ids` and `titles`. Only portal A provides titles."""
    empty_titles = array().cast("array<string>")

    def select_columns(pages: DataFrame, ids: Column, titles: Column) -> DataFrame:
        return pages.select(*_PAGE_COLUMNS, ids.alias("ids"), titles.alias("titles"))

    dfs = []
    if json_sites := [site for site in sites if site in JSON_PORTALS]:
        is_portal_a = col("site") == PORTAL_A
        offers = col("tokens._embedded.offers")
        objects = flatten(array_compact("tokens.markers.objects"))
        ids = when(is_portal_a, offers["offer_id"]).otherwise(objects["id"])
        titles = when(is_portal_a, offers["offer_title"]).otherwise(empty_titles)
        dfs.append(
            select_columns(
                with_tokens(
                    filter_ok_responses(list_pages, *json_sites), _JSON_PAGE_LAYOUT
                ),
                ids,
                titles,
            )
        )
    if PORTAL_C in sites:
        dfs.append(
            select_columns(
                _parse_html_pages(list_pages, _CARD_ID_RULES),
                col("page.ids"),
                empty_titles,
            )
        )
    return reduce(DataFrame.unionByName, dfs)
