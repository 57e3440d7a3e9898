"""Safe string-to-number conversions. Unparseable input returns null.

Spark's casts are both too lenient ('1d', '0x1p3') and too strict (no-break spaces, '-nan'), so input is validated
with a regex before it is cast.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, translate, when

from rentspark.functions.columns import ColumnOrName, as_column
from rentspark.functions.text import extract, trim

_PADDING = r"\p{IsWhite_Space}*+"
_DECIMAL = r"(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?"
_NUMBER = rf"(?i)^{_PADDING}(?:[+-](?=nan))?([+-]?(?:{_DECIMAL}|infinity|inf)|nan){_PADDING}\z"
_INTEGER = rf"^{_PADDING}([+-]?\d++){_PADDING}\z"
_GERMAN_NUMBER = (
    rf"^{_PADDING}(?:[1-9]\d{{0,2}}(?:\.\d{{3}})++(?:,\d++)?|\d++,\d++){_PADDING}\z"
)


def number(text: ColumnOrName) -> Column:
    """Parse an ASCII decimal (optional sign, decimal point and exponent), inf, infinity or nan as a double."""
    return extract(text, _NUMBER).try_cast("double")


def integer(text: ColumnOrName, sql_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign. Return null if the value is invalid or overflows `sql_type`."""
    return extract(text, _INTEGER).try_cast(sql_type)


def parse_as_type(text: ColumnOrName, sql_type: str) -> Column:
    """Convert the text using the parser for `sql_type`."""
    if sql_type == "string":
        return as_column(text)
    return number(text) if sql_type == "double" else integer(text, sql_type)


def parse_german_amount(text: ColumnOrName) -> Column:
    """Parse a leading amount with German thousands and decimal separators: '1.234,50 €' becomes 1234.5."""
    amount_text = extract(trim(text), r"^([\d.,]+)")
    return translate(amount_text, ",.", ".").try_cast("double")


def normalise_german_number(text: ColumnOrName) -> Column:
    """Reformat the text for `number` if it fully matches German notation ('1.200', '2,5'); otherwise keep it as is."""
    text = as_column(text)
    return when(text.rlike(_GERMAN_NUMBER), translate(text, ",.", ".")).otherwise(text)


def is_finite(value: ColumnOrName) -> Column:
    """Check that a double is neither NaN nor infinite. Null input returns null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def clamp(value: ColumnOrName, lower_bound: float, upper_bound: float) -> Column:
    """Clamp the value to the range [lower_bound, upper_bound]."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))
