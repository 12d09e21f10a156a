"""Import archived CSV files whose headers differ in order, case and columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.text import csv_fields, empty_to_null
from skytally.schemas import SNAPSHOT_COLUMNS
from skytally.sources.intake import write_validated_rows

LINES_PER_CHUNK = 1000

_STRICT_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def _split_records(content: Column, num_fields: Column) -> Column:
    """Split file content on newlines, keeping well-formed multiline records of ``num_fields`` fields intact."""
    record_regex = F.format_string(
        f"{_STRICT_FIELD}(?:,{_STRICT_FIELD}){{%d}}",
        F.greatest(num_fields - 1, F.lit(0)),
    )
    return F.regexp_extract_all(
        content, F.concat(F.lit("("), record_regex, F.lit(r"|[^\n]*?)(?:\r?\n|\z)"))
    )


def parse_snapshot_files(
    snapshot_files: DataFrame, spread: bool = True, multiline: bool = False
) -> DataFrame:
    """Parse each ``(file_path, content)`` into one row per non-empty data line, mapping fields by header name.

    A line is ``good`` unless it has an unclosed quote or a different field count from its header. Malformed lines
    keep their text in ``raw_line`` and never consume other lines. Each line carries its file's column mapping, so
    ``spread`` can repartition a large file across many tasks. With ``multiline``, newlines inside the quoted fields
    of an otherwise well-formed record are part of the value, and ``line_no`` counts that record once.
    """
    lines = (
        _split_records(F.col("content"), F.col("layout.width"))
        if multiline
        else F.split("content", r"\r?\n")
    )
    header = F.col("header")
    fields = F.col("fields")
    is_valid = F.col("good")
    layout = F.struct(
        F.size(header).alias("width"),
        *(
            (F.array_position(header, name) - 1).cast("int").alias(name)
            for name in SNAPSHOT_COLUMNS
        ),
    )
    indexed_lines = (
        snapshot_files.withColumn(
            "first_line", F.lower(F.get(F.split("content", r"\r?\n", 2), 0))
        )
        .withColumn("header", csv_fields("first_line"))
        .select("file_path", "content", layout.alias("layout"))
        .select("file_path", "layout", F.posexplode(lines).alias("index", "line"))
        .filter((F.col("index") > 0) & (F.col("line") != ""))
    )
    if spread:
        indexed_lines = indexed_lines.repartition(
            "file_path", F.floor(F.col("index") / LINES_PER_CHUNK)
        )
    return (
        indexed_lines.withColumn("fields", csv_fields("line"))
        .withColumn(
            "good",
            fields.isNotNull() & F.size(fields).eqNullSafe(F.col("layout.width")),
        )
        .select(
            "file_path",
            (F.col("index") + 1).alias("line_no"),
            "good",
            *(
                F.when(
                    is_valid, empty_to_null(F.get(fields, F.col("layout")[name]))
                ).alias(name)
                for name in SNAPSHOT_COLUMNS
            ),
            F.when(~is_valid, F.col("line")).alias("raw_line"),
        )
    )


def import_snapshot_files(
    snapshot_files: DataFrame, root: str, load_name: str = "archive"
) -> DataFrame:
    """Write valid lines to one snapshot table and quarantine malformed ones; return both as stored."""
    return write_validated_rows(parse_snapshot_files(snapshot_files), root, load_name)
