"""Job run identifiers and import results."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from stocktally.sources.reports import Report


@dataclass(frozen=True)
class Run:
    """A job run, identified by a caller-supplied timestamp so that a rerun can reuse the same run id."""

    time: datetime

    @property
    def id(self) -> str:
        return f"{self.time:%Y%m%d%H%M%S}"

    def stamp(self) -> dict[str, Column]:
        """Return the ``run_id`` and ``run_time`` metadata columns."""
        naive_timestamp = self.time.replace(tzinfo=None).isoformat()
        return {
            "run_id": lit(self.id),
            "run_time": lit(naive_timestamp).cast("timestamp_ntz"),
        }


@dataclass(frozen=True)
class ImportResult:
    """The result of an import: the outcome of each input row, the run's totals, and its reports by name."""

    outcomes: DataFrame
    summary: DataFrame
    reports: dict[str, Report]
