"""Audience size validation: block sending if the audience is empty or far from its recent sizes.

Only the ``run_date`` column of the snapshots is read. All steps after the initial count operate
on daily aggregates.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    isnotnull,
    lit,
    sequence,
    stddev_samp,
    when,
    zeroifnull,
)

from porchlight.frames import create_single_row_df
from porchlight.functions.anomalies import (
    OK,
    anomaly_status,
    format_report,
    safe_ratio,
    z_score,
)
from porchlight.functions.times import date_minus


@dataclass(frozen=True)
class GateRules:
    """Baseline window length and anomaly thresholds for audience size validation."""

    history_days: int = 30
    max_ratio: float = 2
    max_z: float = 3


DEFAULT_GATE_RULES = GateRules()


@dataclass(frozen=True)
class ValidationResult:
    """Size validation result for one day. ``message`` holds the failure reason, if any."""

    total_today: int
    avg: float | None
    ratio: float | None
    z_score: float | None
    status: str
    message: str | None

    @property
    def passed(self) -> bool:
        """Whether the audience passed validation and may be sent."""
        return self.status == OK


class AudienceRejected(RuntimeError):
    """Raised when a day's audience fails size validation."""


def daily_totals(snapshots: DataFrame) -> DataFrame:
    """Count rows per snapshot date. Dates with no rows are omitted."""
    return snapshots.groupBy("run_date").agg(count("*").alias("daily_total"))


def split_current_history(totals: DataFrame, days: int = 30) -> DataFrame:
    """Explode each total into ``current`` for its own date and ``history`` for the next ``days``.

    This excludes each day from its own baseline.
    """
    age, size = col("age"), col("daily_total")
    return totals.withColumn("age", explode(sequence(lit(0), lit(days)))).select(
        date_add("run_date", age).alias("run_date"),
        when(age == 0, size).alias("current"),
        when(age > 0, size).alias("history"),
    )


def baseline_stats(history: Column | str = "history") -> list[Column]:
    """Return aggregates for the mean and sample standard deviation of historical totals."""
    return [F.avg(history).alias("avg"), stddev_samp(history).alias("stddev")]


def pair_with_baseline(totals: DataFrame, days: int = 30) -> DataFrame:
    """Return each day's total with its baseline statistics, ratio and z-score.

    A day with no rows is included with a null total if its baseline window has data.
    """
    today, mean = col("total_today"), col("avg")
    return (
        split_current_history(totals, days)
        .groupBy("run_date")
        .agg(F.max("current").alias("total_today"), *baseline_stats())
        .withColumns(
            {
                "ratio": safe_ratio(today, mean),
                "z_score": z_score(today, mean, col("stddev")),
            }
        )
    )


def _size_anomaly_status(rules: GateRules) -> Column:
    return anomaly_status(col("ratio"), col("z_score"), rules.max_ratio, rules.max_z)


def _totals_up_to(snapshots: DataFrame, run_date: date, rules: GateRules) -> DataFrame:
    end_date = lit(run_date)
    in_window = col("run_date").between(
        date_minus(end_date, rules.history_days), end_date
    )
    return daily_totals(snapshots.filter(in_window))


def validate_audience(
    snapshots: DataFrame, run_date: date, rules: GateRules = DEFAULT_GATE_RULES
) -> DataFrame:
    """Compare one day's size with its baseline. Returns one row, or none if the day is empty."""
    return (
        pair_with_baseline(
            _totals_up_to(snapshots, run_date, rules), rules.history_days
        )
        .filter((col("run_date") == run_date) & isnotnull("total_today"))
        .select(
            "total_today",
            "avg",
            "stddev",
            "ratio",
            "z_score",
            _size_anomaly_status(rules).alias("status"),
        )
    )


def validate_days(
    dates: DataFrame, totals: DataFrame, rules: GateRules = DEFAULT_GATE_RULES
) -> DataFrame:
    """Add the validation result for each ``run_date`` in ``dates``, using the daily ``totals``."""
    status = col("status")
    size = col("total_today")
    metrics = {name: col(name) for name in ("avg", "ratio", "z_score")}
    return (
        dates.join(
            broadcast(pair_with_baseline(totals, rules.history_days)),
            "run_date",
            "left",
        )
        .select(
            *dates.columns,
            zeroifnull(size).alias("total_today"),
            *metrics,
            when(size.isNull(), "EMPTY")
            .otherwise(_size_anomaly_status(rules))
            .alias("status"),
        )
        .withColumns(
            {
                "passed": status == OK,
                "message": when(status != OK, format_report(status, size, **metrics)),
            }
        )
    )


def quality_gate(
    snapshots: DataFrame, rules: GateRules = DEFAULT_GATE_RULES
) -> DataFrame:
    """Validate every calendar day from the first snapshot to the last."""
    totals = daily_totals(snapshots)
    date_range = totals.agg(
        sequence(F.min("run_date"), F.max("run_date")).alias("days")
    )
    return validate_days(
        date_range.select(explode("days").alias("run_date")), totals, rules
    )


def validate_day(
    snapshots: DataFrame, run_date: date, rules: GateRules = DEFAULT_GATE_RULES
) -> ValidationResult:
    """Return the validation result for ``run_date``, even if it has no snapshot."""
    date_df = create_single_row_df(snapshots.sparkSession).select(
        lit(run_date).alias("run_date")
    )
    result_df = validate_days(date_df, _totals_up_to(snapshots, run_date, rules), rules)
    return ValidationResult(**result_df.drop("run_date", "passed").first().asDict())


def require_passing_day(
    snapshots: DataFrame, run_date: date, rules: GateRules = DEFAULT_GATE_RULES
) -> ValidationResult:
    """Validate ``run_date`` and return the result, raising :class:`AudienceRejected` on failure."""
    result = validate_day(snapshots, run_date, rules)
    if not result.passed:
        raise AudienceRejected(result.message)
    return result
