"""Expressions that parse and normalize string fields from feeds and snapshot files."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions import ColumnOrName, as_column, reusable

# Strings that represent a missing value in snapshot files.
MISSING_MARKERS = ("", "nan", "NaN", "None", "N/A", "NA", "NULL", "null")

_AMERICAS = ("North America", "South America")
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = rf'"{_QUOTED_TEXT_PATTERN}"[^,]*+|(?!")[^,]*+'


@reusable
def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace is not trimmed."""
    text = as_column(text)
    return F.when(text != "", text)


@reusable
def marker_to_null(text: ColumnOrName) -> Column:
    """Replace values that exactly match one of the ``MISSING_MARKERS`` with null."""
    text = as_column(text)
    return F.when(~text.isin(*MISSING_MARKERS), text)


@reusable
def parse_ground_flag(text: ColumnOrName) -> Column:
    """Parse exactly ``0`` or ``1`` as an integer. Anything else becomes null and never counts as airborne."""
    text = as_column(text)
    return F.when(text == "0", 0).when(text == "1", 1)


@reusable
def cast_distance(text: ColumnOrName) -> Column:
    """Parse ``text`` as a finite double, or null. A plain cast would also accept ``inf``, ``1d`` and ``0x1p3``."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


@reusable
def merge_americas(continent: ColumnOrName) -> Column:
    """Call both North America and South America ``America``."""
    continent = as_column(continent)
    # The regex is only needed for the rare values that contain one of the names as a substring.
    return (
        F.when(continent.isin(*_AMERICAS), "America")
        .when(
            continent.contains(" America"),
            F.regexp_replace(continent, "|".join(_AMERICAS), "America"),
        )
        .otherwise(continent)
    )


@reusable
def manufacturer(model: ColumnOrName) -> Column:
    """Extract the manufacturer, the part of the model name before the first space."""
    return F.substring_index(model, " ", 1)


@reusable
def spelling_key(text: ColumnOrName) -> Column:
    """Build a lowercase, trimmed match key, collapsing runs of spaces, tabs and non-breaking spaces."""
    return F.lower(F.trim(F.regexp_replace(text, r"[ \t\u00A0]+", " ")))


@reusable
def csv_fields(line: ColumnOrName) -> Column:
    """Parse a CSV line into a variable-length array of fields; null if a quoted field is unterminated.

    ``from_csv`` is unsuitable because it requires a schema up front and silently accepts unterminated quotes.
    """
    line = as_column(line)
    delimited = F.concat(F.lit(","), line)
    pattern = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"(.*)'

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.startswith('"'),
            F.concat(unescaped, F.regexp_extract(field, pattern, 2)),
        ).otherwise(field)

    return F.when(~line.contains('"'), F.split(line, ",")).when(
        delimited.rlike(rf"\A(?:,(?:{_CSV_FIELD_PATTERN}))++\z"),
        F.transform(
            F.regexp_extract_all(delimited, F.lit(rf",({_CSV_FIELD_PATTERN})")), unquote
        ),
    )
