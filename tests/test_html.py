"""Tests for rule-based extraction from possibly malformed HTML, and for link resolution."""

import pytest
from pyspark.sql.functions import lit

from rentspark.operators.html import JOINED_TEXT, ExtractionRule, extract_html
from rentspark.plans.extraction.documents import html_rule_extraction
from tests.support.tables import (
    create_dataframe,
    append_to_tables,
    get_query_plan,
    collect_as_dicts,
)

CASES = {
    "names ignore case": ("<DIV CLASS=a>x</Div>", ExtractionRule("div.a"), "x"),
    "a class is a whole word": (
        '<p class="ab">x<p class="b a">y',
        ExtractionRule(".a"),
        "y",
    ),
    "a quoted bracket does not end a tag": (
        "<a title='1 > 0' href=/x>",
        ExtractionRule("a", "@href"),
        "/x",
    ),
    "the first of two attributes counts": (
        "<a id=1 id=2>",
        ExtractionRule("a", "@id"),
        "1",
    ),
    "entities are decoded": (
        "<p>&lt;b&gt; &#228;&euro;</p>",
        ExtractionRule("p"),
        "<b> ä€",
    ),
    "a query is no entity": (
        '<a href="?a&amp;b&copy=1">',
        ExtractionRule("a", "@href"),
        "?a&b&copy=1",
    ),
    "own text skips children": (
        "<p><b>x</b> y <i>z</i>w</p>",
        ExtractionRule("p"),
        " y ",
    ),
    "a lone bracket is text": ("<p>1 < 2 <3</p>", ExtractionRule("p"), "1 < 2 <3"),
    "a stray end tag is ignored": ("<p>x</b>y</p>", ExtractionRule("p"), "xy"),
    "scripts and comments are no content": (
        "<p>a<script>'</p>'</script><!--<p>-->b",
        ExtractionRule("p", JOINED_TEXT),
        "a\nb",
    ),
    "a cut-off tag is dropped": (
        '<p>a<b class="x',
        ExtractionRule("p", JOINED_TEXT),
        "a",
    ),
    "a tag cut off in a quote is dropped": (
        '<p>a<b class="x>y</b>',
        ExtractionRule("p|b", many=True),
        ["a"],
    ),
    "an unclosed comment hides the rest": (
        "<p>a<!-- <p>b</p>",
        ExtractionRule("p", JOINED_TEXT, many=True),
        ["a"],
    ),
    "a void element holds nothing": (
        "<p><img>a<i/>b",
        ExtractionRule("img|i", JOINED_TEXT, many=True),
        ["", ""],
    ),
    "own rows skip an inner table": (
        "<table><tr>1<td><table><tr>2</table><tr>3",
        ExtractionRule("table:first tr:own", many=True),
        ["1", "3"],
    ),
    "an element ends with its parent": (
        "<div><b>x</div>y",
        ExtractionRule("b", JOINED_TEXT),
        "x",
    ),
    "a paragraph ends at the next": (
        "<p><b>x<br><p>y",
        ExtractionRule("p", JOINED_TEXT, many=True),
        ["x", "y"],
    ),
    "a list shields the outer item": (
        "<li>a<ul><li>b</ul><li>c",
        ExtractionRule("li", JOINED_TEXT, True),
        ["a\nb", "b", "c"],
    ),
    "nested scopes match once": (
        "<nav><a>1</a><nav><a>2</a></nav><a>3",
        ExtractionRule("nav a", many=True),
        ["1", "2", "3"],
    ),
    "children only": (
        "<div><b><i>1</i></b><i>2</i></div>",
        ExtractionRule("div > i", many=True),
        ["2"],
    ),
    "siblings of a heading": (
        "<i>0</i><p><i>1</i><b>Cost</b><i>2",
        ExtractionRule("b:contains(os) ~ i", many=True),
        ["1", "2"],
    ),
    "choices stay in page order": (
        "<tr><td>1<th>2<td>3",
        ExtractionRule("th|td", many=True),
        ["1", "2", "3"],
    ),
    "first does not fall back": (
        "<p></p><p><b>x</b></p>",
        ExtractionRule("p:first b"),
        None,
    ),
    "depth is no limit": ("<b>" * 20_000 + "<i>x", ExtractionRule("i"), "x"),
    "a null page is empty": (None, ExtractionRule("p", many=True), []),
}

# Examples from RFC 3986, section 5.4, with fragments removed from the resolved URLs.
RFC_BASE = "http://a/b/c/d;p?q"
RFC_EXAMPLES = {
    "g:h": "g:h",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q",
    "g;x?y#s": "http://a/b/c/g;x?y",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "http:g": "http:g",
}


@pytest.fixture(scope="module")
def extracted(spark):
    """Apply every rule to every page in a single Spark job."""
    pages_df = create_dataframe(
        spark,
        "name string, body string",
        [(name, body) for name, (body, _, _) in CASES.items()],
    )
    rules = {name: rule for name, (_, rule, _) in CASES.items()}
    return {
        row["name"]: row["page"]
        for row in collect_as_dicts(extract_html(pages_df, "body", rules))
    }


@pytest.mark.parametrize("name", CASES)
def test_rule_extracts_expected_value(extracted, name):
    assert extracted[name][name] == CASES[name][2]


@pytest.mark.parametrize("arguments", [[""], ["div + p"], ["p:last"], ["p", "href"]])
def test_invalid_rule_raises_on_construction(arguments):
    with pytest.raises(ValueError):
        ExtractionRule(*arguments)


def test_filtering_on_result_evaluates_udf_once(spark):
    pages_df = extract_html(
        create_dataframe(spark, "body string", [("<p>x",)]),
        "body",
        {"text": ExtractionRule("p")},
    )
    assert (
        get_query_plan(pages_df.filter("page.text = 'x'")).count("ArrowEvalPython") == 1
    )


def test_invalid_utf8_bytes_do_not_fail_batch(spark):
    # Synthetic test page encoded as Latin-1.
    pages_df = spark.range(1).select(
        lit("<p>Küche".encode("latin-1")).cast("string").alias("body")
    )
    result_df = extract_html(pages_df, "body", {"text": ExtractionRule("p")}).select(
        "page.text"
    )
    assert result_df.first().text == "K\N{REPLACEMENT CHARACTER}che"


def test_rule_extraction_accepts_custom_rules(spark, tmp_path):
    data_dir = append_to_tables(
        tmp_path, pages=[{"page_id": 1, "html": "<img src=a><img><img src=b>"}]
    )
    result_df = html_rule_extraction(
        spark, data_dir, {"the page's pictures": ExtractionRule("img", "@src")}
    )
    assert list(map(tuple, result_df.collect())) == [
        (1, "the page's pictures", i, src) for i, src in enumerate("ab")
    ]
