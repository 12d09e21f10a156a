"""Top-N helpers. Spark applies the limit in each task before the shuffle, so a large group is never shuffled whole."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions import ColumnOrName


def top_row(
    df: DataFrame, metric: str, tiebreaker: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the highest ``metric``, overall or per ``by`` group. The lowest ``tiebreaker`` wins ties."""
    order_by = [F.desc(metric), tiebreaker]
    return (
        top_per_group(df, by, order_by, 1).drop("place")
        if by
        else df.orderBy(*order_by).limit(1)
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows per ``by`` group, with a 1-based row number in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def column_max(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the maximum of each column, overall or per ``by`` group. The values may come from different rows."""
    return df.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in df.columns if name not in by)
    )
