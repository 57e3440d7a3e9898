"""Extract values from an HTML column using declarative rules.

Spark's XPath functions require well-formed XML, so pages are parsed in Python, one Arrow batch at a time. Python only
extracts the raw values selected by the rules. Filtering, cleaning and validation are left to Spark.
"""

import re
import sys
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from rentspark.functions.columns import evaluate_once
from rentspark.operators import html_batch
from rentspark.operators.html_batch import Pages, as_firsts, as_lists, split_batch
from rentspark.session import SMALL_ARROW_BATCH_SETTINGS, set_defaults

# Pickle these modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(html_batch)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OWN_TEXT = "own text"
JOINED_TEXT = "joined text"

# Parsed pages use far more memory than their source, so each batch is parsed in chunks of roughly this size.
_CHUNK_BYTES = 1 << 20

_SIMPLE_SELECTOR = r"[.#]?[\w-]++|\[[\w-]+(?:=[^\]]*)?\]"
_SELECTOR_STEP = re.compile(
    rf"\s*([>~]?)\s*((?:{_SIMPLE_SELECTOR}|\|)++)(:own)?(?::contains\(([^)]*)\))?(:first)?"
)


@dataclass(frozen=True)
class ExtractionRule:
    """A selector and the value to extract from the elements it matches.

    `selector` is a chain of CSS-like steps. A step matches a tag, `.class`, `#id`, `[name]` or `[name=value]`, or
    alternatives such as `td|th`. It searches descendants by default, children after `>` and the parent's children
    after `~`. It accepts the suffixes `:own`, `:contains(word)` and `:first`, in that order. `:own` excludes matches
    inside a nested element with the same tag as the context element (e.g. the rows of a nested table).

    `take` is OWN_TEXT (the first direct text node, untrimmed), JOINED_TEXT (all descendant text, one trimmed node
    per line), an attribute as '@name', or a mapping of field names to nested rules, which produces a struct.

    The result is the value of the first match, or null. With `many` it is an array with one value per match.
    """

    selector: str
    take: "str | Mapping[str, Rule]" = OWN_TEXT
    many: bool = False

    def __post_init__(self) -> None:
        if (
            not _SELECTOR_STEP.match(self.selector)
            or _SELECTOR_STEP.sub("", self.selector).strip()
        ):
            raise ValueError(f"unreadable selector {self.selector!r}")
        if (
            isinstance(self.take, str)
            and self.take not in (OWN_TEXT, JOINED_TEXT)
            and not self.take.startswith("@")
        ):
            raise ValueError(f"a rule cannot take {self.take!r}")


def extract_html(
    pages: DataFrame, column: str, rules: Mapping[str, ExtractionRule]
) -> DataFrame:
    """Add a `page` struct with one field per rule. Each page is parsed once; null pages are treated as empty."""
    set_defaults(pages.sparkSession, SMALL_ARROW_BATCH_SETTINGS)

    @arrow_udf(_result_type(rules))
    def apply_rules(sources: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_read(chunk, rules) for chunk in split_batch(sources, _CHUNK_BYTES)]
        )

    return pages.withColumn("page", evaluate_once(apply_rules(make_valid_utf8(column))))


def _result_type(take: str | Mapping[str, ExtractionRule]) -> DataType:
    if isinstance(take, str):
        return StringType()
    types = {name: _result_type(rule.take) for name, rule in take.items()}
    return StructType(
        [
            StructField(name, ArrayType(dtype) if take[name].many else dtype)
            for name, dtype in types.items()
        ]
    )


def _read(sources: pa.Array, rules: Mapping[str, ExtractionRule]) -> pa.Array:
    """Parse a chunk of pages and apply the rules. Intermediate data is freed before the next chunk is parsed."""
    # Crawls fetch the same page repeatedly, so deduplicate before parsing.
    encoded = sources.cast(pa.string()).fill_null("").dictionary_encode()
    pages = Pages(encoded.dictionary)
    return _extract_values(pages, pages.roots, rules).take(encoded.indices)


def _extract_values(
    pages: Pages, elements: np.ndarray, take: str | Mapping[str, ExtractionRule]
) -> pa.Array:
    if take == OWN_TEXT:
        return pages.own_text(elements)
    if take == JOINED_TEXT:
        return pages.joined_text(elements)
    if isinstance(take, str):
        return pages.attribute(elements, take.removeprefix("@").lower())
    return pa.StructArray.from_arrays(
        [_apply_rule(pages, elements, rule) for rule in take.values()], list(take)
    )


def _apply_rule(pages: Pages, scopes: np.ndarray, rule: ExtractionRule) -> pa.Array:
    """Evaluate the rule within each scope. Matches are tracked as (scope index, element) pairs."""
    scope_ids = np.arange(len(scopes))
    elements = scopes
    for axis, pattern, own_only, substring, first_only in _SELECTOR_STEP.findall(
        rule.selector
    ):
        context_ids, elements = _match_selector_step(
            pages, elements, axis, pattern, bool(own_only), substring
        )
        scope_ids, elements = np.divmod(
            np.unique(scope_ids[context_ids] * pages.size + elements), pages.size
        )
        if first_only:
            is_first = np.diff(scope_ids, prepend=-1) > 0
            scope_ids = scope_ids[is_first]
            elements = elements[is_first]
    aggregate = as_lists if rule.many else as_firsts
    return aggregate(
        _extract_values(pages, elements, rule.take), scope_ids, len(scopes)
    )


def _match_selector_step(
    pages: Pages,
    elements: np.ndarray,
    axis: str,
    pattern: str,
    own_only: bool,
    substring: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Evaluate one selector step, returning parallel arrays of indices into `elements` and matched elements."""
    search_roots = pages.parents[elements] if axis == "~" else elements
    choices = [
        re.findall(_SIMPLE_SELECTOR, choice)
        for choice in re.findall(f"(?:{_SIMPLE_SELECTOR})+", pattern)
    ]
    context_ids, matches = pages.below(search_roots, choices)
    mask = (
        pages.parents[matches] == search_roots[context_ids]
        if axis
        else np.ones(len(matches), bool)
    )
    if own_only:
        mask &= (
            pages.closest(matches, like=elements[context_ids]) == elements[context_ids]
        )
    if substring:
        mask &= np.asarray(pc.match_substring(pages.joined_text(matches), substring))
    return context_ids[mask], matches[mask]
