"""Column expressions for words, shingles and spans. All run in the JVM, without Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions import ColumnOrName, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[\p{L}\p{N}\p{M}]+"
# The lookahead skips plain spaces and avoids the slower Unicode class check for the most common letters.
_SEPARATOR_PATTERN = r"(?=[^a-z ])[^\p{L}\p{N}\p{M}]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of per element when a lambda in ``func`` uses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def utf8(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return null_to_empty(text).cast("binary")


def words(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace without normalizing it, matching ``bytes.split``."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def terms(text: ColumnOrName) -> Column:
    """Extract lowercase alphanumeric tokens, ignoring differences in case, punctuation and whitespace."""
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(TERM_PATTERN), 0)


def space_separated_terms(text: ColumnOrName) -> Column:
    """Return the ``terms`` as one string with only spaces around them. Faster than extracting and joining them."""
    return F.regexp_replace(F.lower(null_to_empty(text)), _SEPARATOR_PATTERN, " ")


def joined(shingle: Column) -> Column:
    """Join the words of a shingle with spaces."""
    return F.concat_ws(" ", shingle)


def shingles(
    tokens: Column, width: Column | int, encode: Callable[[Column], Column] = joined
) -> Column:
    """Apply ``encode`` to each n-gram of ``width`` tokens, in order. Return an empty array if there are fewer tokens."""

    def build_shingles(bound_tokens: Column) -> Column:
        placeholders = F.array_repeat(F.lit(0), F.size(bound_tokens) - width + 1)
        return F.transform(
            placeholders,
            lambda _, start: encode(F.slice(bound_tokens, start + 1, width)),
        )

    return bind(tokens, build_shingles)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into a sorted array of disjoint spans.

    With starts and ends sorted separately, a gap occurs exactly where a start is greater than the previous end.
    """

    def merge(boundaries: Column) -> Column:
        starts = boundaries["starts"]
        ends = boundaries["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    return bind(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["end"]).alias("ends"),
        ),
        merge,
    )
