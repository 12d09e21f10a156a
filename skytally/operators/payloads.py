"""Parse raw feed responses into positions and report the ingestion status of each zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.joins import distinct_values_array
from skytally.schemas import REPORT_FIELDS, to_ddl

# Read text fields as variants so their JSON type can be validated: a string schema would coerce 17 to "17".
_TEXT_FIELDS = [name for name, dtype in REPORT_FIELDS.items() if dtype == "string"]
_ENVELOPE_SCHEMA = f"items array<struct<{to_ddl(REPORT_FIELDS | dict.fromkeys(_TEXT_FIELDS, 'variant'))}>>, fault string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

_HAS_NON_STRING_VALUE = " or ".join(
    f"schema_of_variant(report.{name}) not in ('STRING', 'VOID')"
    for name in _TEXT_FIELDS
)
_REPORT_VALUE_EXPRS = [
    f"if(reason is null, cast(report.{name} as {dtype}), null) as {name}"
    for name, dtype in REPORT_FIELDS.items()
]
_REJECTION_REASON = f"""case
    when coalesce(payload, '') = '' then 'empty response'
    when startswith(ltrim(payload), '<') then 'web page instead of data'
    when report is null then 'not one JSON object'
    when envelope.fault is not null or {_HAS_NON_STRING_VALUE} then 'a field has the wrong type'
    when coalesce(try_cast(report.id as string), '') = '' then 'no flight id'
end"""


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse and validate each response, adding ``good``, ``reason`` and the eight report columns.

    A response is valid if it is exactly one JSON object with an ID and the expected field types. Valid rows contain
    the parsed values, while invalid rows keep the raw ``payload`` instead. Also supports streaming DataFrames.
    """
    # Spark stops after the first JSON value, so wrap the payload in two sentinels that must both parse intact.
    # The sentinel is the payload's own hash, which cannot occur in the payload.
    wrapped_json = F.concat(
        F.lit('{"items": [{"id": "'),
        "mark",
        F.lit('"}, '),
        "payload",
        F.lit(', {"id": "'),
        "mark",
    )
    is_single_value = "size(envelope.items) = 3 and " + " and ".join(
        f"try_cast(get(envelope.items, {index}).id as string) = mark"
        for index in (0, 2)
    )
    return (
        payloads.withColumn("mark", F.sha2("payload", 256))
        .withColumn(
            "envelope",
            F.from_json(
                F.concat(wrapped_json, F.lit('"}]}')),
                _ENVELOPE_SCHEMA,
                _STRICT_JSON_OPTIONS,
            ),
        )
        .withColumn(
            "report", F.expr(f"if({is_single_value}, get(envelope.items, 1), null)")
        )
        .withColumn("reason", F.expr(_REJECTION_REASON))
        .selectExpr(
            "payload_id",
            "zonename",
            "run_at",
            "reason is null as good",
            "reason",
            *_REPORT_VALUE_EXPRS,
            "if(reason is null, null, payload) as payload",
        )
    )


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count valid and invalid parsed responses."""
    return [
        F.count_if("good").alias("good_count"),
        F.count_if(~F.col("good")).alias("bad_count"),
    ]


def fetch_status() -> Column:
    """Derive the status (``ok``, ``partial``, ``failed`` or ``empty``) from the ``outcome_counts`` columns."""
    good = F.col("good_count")
    bad = F.col("bad_count")
    return (
        F.when(good + bad == 0, "empty")
        .when(good == 0, "failed")
        .when(bad == 0, "ok")
        .otherwise("partial")
    )


def zone_ingest_status(parsed_df: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the valid and invalid response counts and the ``fetch_status`` for every run and zone in ``zones``."""
    counts = parsed_df.groupBy("run_at", "zonename").agg(
        F.struct(*outcome_counts()).alias("counts")
    )
    counts_by_zone = F.map_from_entries(F.collect_list(F.struct("zonename", "counts")))
    runs = counts.groupBy("run_at").agg(counts_by_zone.alias("seen"))
    run_zones = runs.withColumn(
        "zonename", F.explode(distinct_values_array(zones, "zonename"))
    )
    zone_counts = F.try_element_at("seen", "zonename")
    totals = (
        F.coalesce(zone_counts[name], F.lit(0)).alias(name)
        for name in ("good_count", "bad_count")
    )
    return run_zones.select("run_at", "zonename", *totals).withColumn(
        "status", fetch_status()
    )
