"""Storage paths and accessors for a campaign's tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from porchlight.schemas import (
    BIGINT,
    DATE,
    INT,
    METRIC_POINTS,
    STRING,
    TIMESTAMP,
    columns,
)
from porchlight.sources.ledger import LEDGER, as_batch_log
from porchlight.sources.tables import scan_days, scan_or_empty
from porchlight.sources.versioned import VersionedTable

RETRY_QUEUE = columns(
    renter_id=STRING,
    batch_id=BIGINT,
    status_code=INT,
    failed_at=TIMESTAMP,
    failures=BIGINT,
)

UNDELIVERED = columns(
    batch_no=BIGINT, run_date=DATE, renter_id=STRING, outcome=STRING, status_code=INT
)


@dataclass(frozen=True)
class Campaign:
    """A campaign and its dedicated root directory on shared storage.

    Only one job at a time may send for a given campaign and date, because concurrent jobs would
    not see each other's deliveries.
    """

    spark: SparkSession
    campaign_id: str
    root: str

    @property
    def snapshots_path(self) -> str:
        """Path to the daily audience snapshots, scored or unscored."""
        return f"{self.root}/snapshots"

    @property
    def ledger_path(self) -> str:
        """Path to the ledger, which records the outcome of every delivery attempt."""
        return f"{self.root}/ledger"

    @property
    def journal_path(self) -> str:
        """Path to the journal of in-progress and interrupted sends."""
        return f"{self.root}/journal"

    @property
    def run_log_path(self) -> str:
        """Path to the summaries of completed runs."""
        return f"{self.root}/run_log"

    @property
    def blocked_days_path(self) -> str:
        """Path to the dates blocked by the audience size check, with the reasons."""
        return f"{self.root}/blocked_days"

    @property
    def metrics_path(self) -> str:
        """Path to the metric points reported by runs."""
        return f"{self.root}/metric_points"

    @property
    def retry_queue(self) -> VersionedTable:
        """Renters whose last delivery failed. Each run sends to them first and updates the queue."""
        return VersionedTable(self.spark, f"{self.root}/retry_queue", RETRY_QUEUE)

    @property
    def undelivered(self) -> VersionedTable:
        """Failed and blocked batches from the latest backlog send."""
        return VersionedTable(self.spark, f"{self.root}/undelivered", UNDELIVERED)

    def read_metrics(self) -> DataFrame:
        """Return the reported run metrics in the ``metric_points`` schema."""
        return scan_or_empty(self.spark, self.metrics_path, METRIC_POINTS)

    def read_batch_log(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the result of :meth:`read_ledger` in the ``send_batches`` schema."""
        return as_batch_log(self.read_ledger(days))

    def read_ledger(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the current ledger rows for the given days, or for all days by default."""
        if days is None:
            ledger = scan_or_empty(self.spark, self.ledger_path, LEDGER)
        else:
            ledger = scan_days(self.spark, self.ledger_path, LEDGER, days)
        return ledger.filter(col("campaign_id") == self.campaign_id)
