"""Parsers for the free-text terms of an offer: deposit and move-in date.

All functions expect trimmed text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_replace, translate, when

from rentspark.functions.columns import decode, first_matching_label
from rentspark.functions.numbers import is_finite
from rentspark.functions.text import extract

_PLAIN_AMOUNT = r"\d+(?:\.\d{1,2})?"
_GERMAN_AMOUNT = r"\d++(?:\.\d{3})*+(?:,(?:\d{1,2}|-))?"
_AMOUNT = rf"(?i)^(?:({_PLAIN_AMOUNT})|({_GERMAN_AMOUNT}))(?![\d.,])"
_AMOUNT_IN_EUROS = _AMOUNT + r"(?: *(?:€|eur))?\z"
_AMOUNT_IN_MONTHLY_RENTS = _AMOUNT + r" *(?:kaltmieten|monatsmieten|nkm)\z"

_FROM_PREFIX = "(?i)^(?:ab )?"
_GERMAN_DATE = _FROM_PREFIX + r"(\d{1,2})\.(\d{1,2})\.((?:19|[2-9]\d)\d\d)\z"
_ISO_DATE = _FROM_PREFIX + r"((?:19|[2-9]\d)\d\d-\d\d-\d\d)\z"
_IMMEDIATELY = _FROM_PREFIX + r"(?:sofort|immediately)\z"


def deposit_kind(text: Column) -> Column:
    """Classify the deposit text as 'amount', 'months', 'missing' or 'other'."""
    conditions = {
        "missing": _is_missing(text),
        "amount": text.rlike(_AMOUNT_IN_EUROS),
        "months": text.rlike(_AMOUNT_IN_MONTHLY_RENTS),
    }
    return first_matching_label(conditions, otherwise="other")


def deposit_amount(text: Column, kind: Column, base_rent: Column) -> Column:
    """Convert the deposit text to euros based on `kind`: '1.200 €' becomes 1200 and '850.5' becomes 850.5."""
    plain_amount = extract(text, _AMOUNT, 1)
    german_amount = translate(extract(text, _AMOUNT, 2), ",.-", ".")
    amount = coalesce(plain_amount, german_amount).try_cast("double")
    rent_based_amount = amount * base_rent
    return decode(
        kind,
        {
            "amount": amount,
            "months": when(is_finite(rent_based_amount), rent_based_amount),
        },
    )


def parse_available_date(text: Column) -> Column:
    """Parse a day.month.year or yyyy-mm-dd date with an optional 'ab ' prefix. Invalid dates return null."""
    german_date = when(
        text.rlike(_GERMAN_DATE), regexp_replace(text, _GERMAN_DATE, "$3-$2-$1")
    )
    return coalesce(german_date, extract(text, _ISO_DATE)).try_cast("date")


def move_in_kind(text: Column, parsed_date: Column) -> Column:
    """Classify move-in text as 'date', 'immediate', 'missing' or 'other', given its `parse_available_date` result."""
    conditions = {
        "missing": _is_missing(text),
        "date": parsed_date.isNotNull(),
        "immediate": text.rlike(_IMMEDIATELY),
    }
    return first_matching_label(conditions, otherwise="other")


def _is_missing(text: Column) -> Column:
    return text.isNull() | (text == "")
