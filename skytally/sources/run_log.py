"""Job run log that records each stage, the time it processed up to, and its outcome."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.times import as_utc
from skytally.sources import files
from skytally.sources.tables import literal_table

SUCCEEDED, FAILED = "succeeded", "failed"

_SCHEMA = "stage string, through timestamp, outcome string, error string, figures map<string, bigint>, recorded_at timestamp"


@dataclass(frozen=True)
class RunLog:
    """An append-only log table stored in the history or results directory that it describes."""

    spark: SparkSession
    root: str

    @property
    def _path(self) -> str:
        return f"{self.root}/_runs/log"

    def read(self) -> DataFrame:
        """Read all log entries."""
        return files.read_parquet(self.spark, self._path, _SCHEMA)

    @contextmanager
    def outcome_of(self, stage: str, through: datetime) -> Iterator[dict[str, int]]:
        """Log the ``with`` block's outcome and the metrics it adds to the yielded dict. Exceptions are re-raised."""
        metrics = {}
        try:
            yield metrics
        except Exception as error:
            self._record(
                stage, through, FAILED, f"{type(error).__name__}: {error}", metrics
            )
            raise
        self._record(stage, through, SUCCEEDED, None, metrics)

    def _record(
        self,
        stage: str,
        through: datetime,
        outcome: str,
        error: str | None,
        metrics: Mapping,
    ) -> None:
        entry = (stage, as_utc(through), outcome, error, metrics, datetime.now(UTC))
        literal_table(self.spark, [entry], _SCHEMA).write.mode("append").parquet(
            self._path
        )
