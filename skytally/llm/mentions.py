"""Rule-based extraction of identifier mentions from text, covering known kinds and unclassified candidates."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.rows import identity
from skytally.llm.text import bind

UNKNOWN_KIND = "identifier"
CONTEXT_CHARACTERS = 96
# Matches the text immediately before a quoted credential value, such as: api_key = "
_CREDENTIAL_PREFIX_PATTERN = r"""(?i)(?:passw(?:or)?d|secret|token|(?:api|access|secret)[ _-]?key)["']? *[:=] *["']\z"""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    return F.length(_extract_digits(value)).between(14, 19) & (
        F.aggregate(terms, F.lit(0), lambda a, b: a + b) % 10 == 0
    )


class DetectionRule(NamedTuple):
    """A rule that detects the leftmost non-overlapping matches of ``pattern`` and keeps those that pass ``valid``.

    ``hallmark`` is a much cheaper prefilter regex that every match must contain.
    """

    kind: str
    hallmark: str
    pattern: str
    valid: Callable[[Column], Column] = lambda value: F.lit(True)


# The lookbehinds and possessive quantifiers do not change what these patterns match. They keep matching linear and
# prevent stack overflows, even on a run of a million letters or digits.
RULES = (
    DetectionRule(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    DetectionRule(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    DetectionRule("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    DetectionRule(
        "phone",
        "[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
    # Account numbers, usernames, handles and similar: six or more characters, not all of them letters.
    DetectionRule(
        UNKNOWN_KIND,
        "[0-9@_]",
        r"(?<![\w@\p{L}])(?<!\w[./-])(?=(?:[A-Za-z]++[./-]?+)*+[0-9@_])@?\w++(?:[@./-]\w++)*+",
        lambda value: (F.length(value) >= 6) & value.rlike("[0-9@_]"),
    ),
)
KINDS = [rule.kind for rule in RULES]


def _extract_matches(rule: DetectionRule, text: Column) -> Column:
    """Return all matches in order, each with its context and end offset in code points from the previous match's end."""

    def build_match_structs(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def is_credential(value: Column, i: Column) -> Column:
            # Include the previous match: a key name such as api_key is itself a match, so it precedes the gap.
            prefix_parts = (
                F.right(part, F.lit(CONTEXT_CHARACTERS))
                for part in (F.get(values, i - 1), gaps[i])
            )
            return value.rlike("[0-9]") & F.concat_ws("", *prefix_parts).rlike(
                _CREDENTIAL_PREFIX_PATTERN
            )

        return F.transform(
            values,
            lambda value, i: F.struct(
                F.lit(rule.kind).alias("kind"),
                i.alias("nth"),
                (F.length(gaps[i]) + F.length(value)).alias("advance"),
                F.when(rule.valid(value), value).alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
                is_credential(value, i).alias("credential"),
            ),
        )

    matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0).alias("values")
    segments = F.struct(matches, F.split(text, rule.pattern).alias("gaps"))
    return F.when(
        text.rlike(rule.hallmark), bind(segments, build_match_structs)
    ).otherwise(F.array())


def find_mentions(documents: DataFrame) -> DataFrame:
    """Return one row per mention: ``identity``, ``kind``, ``start``, ``end``, ``value``, ``before`` and ``after``.

    ``before`` and ``after`` hold the surrounding text. Offsets are zero-based code points. Mentions from different
    rules may overlap, but an ``UNKNOWN_KIND`` mention is dropped if it overlaps any other kind. ``credential`` flags a
    quoted value that contains a digit and is assigned to a name such as ``password`` or ``api_key``.
    """
    by_document = Window.partitionBy("identity")
    frame = (Window.unboundedPreceding, Window.currentRow)
    end = (
        F.sum("advance")
        .over(Window.partitionBy("identity", "kind").orderBy("nth").rowsBetween(*frame))
        .cast("int")
    )
    is_known = F.col("kind") != UNKNOWN_KIND
    prev_known_end = F.max(F.when(is_known, F.col("end"))).over(
        by_document.orderBy("start").rangeBetween(*frame)
    )
    next_known_start = F.min(F.when(is_known, F.col("start"))).over(
        by_document.orderBy(F.desc("start")).rangeBetween(*frame)
    )
    overlaps = F.coalesce(
        (prev_known_end > F.col("start")) | (next_known_start < F.col("end")),
        F.lit(False),
    )
    return (
        documents.filter(F.col("text").rlike(RULES[-1].hallmark))
        .select(identity().alias("identity"), "text")
        .select(
            "identity",
            F.inline(
                F.concat(*(_extract_matches(rule, F.col("text")) for rule in RULES))
            ),
        )
        .distinct()
        .repartition("identity")
        .withColumn("end", end)
        .filter(F.isnotnull("value"))
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn("overlaps", overlaps)
        .filter(is_known | ~F.col("overlaps"))
        .select(
            "identity", "kind", "start", "end", "value", "before", "after", "credential"
        )
    )
