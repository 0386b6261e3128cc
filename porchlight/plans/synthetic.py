"""Plans that generate synthetic tables for load tests, sized to match the real profile table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from porchlight import schemas
from porchlight.operators import synthetic
from porchlight.plans.defaults import RUN_TS
from porchlight.scratch import materialize, new_scratch_path
from porchlight.sources.tables import Tables


def _write(rows: DataFrame, schema: StructType, out_dir: str | None) -> DataFrame:
    rows.select(*schema.names).write.parquet(
        out_dir or new_scratch_path(rows.sparkSession, "synthetic")
    )
    return rows


def generate_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int | None = None,
    run_ts: datetime = RUN_TS,
    seed: int = synthetic.DEFAULT_SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Generate profiles, 10% of which form a planted cohort that passes every eligibility rule.

    ``size`` defaults to the row count of the existing profile table.
    """
    if size is None:
        size = Tables(spark, data_dir)["renter_profiles"].count()
    return _write(
        synthetic.generate_profiles(spark, size, run_ts, seed),
        schemas.PROFILES,
        out_dir,
    )


def generate_suppressions(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = 0.1,
    run_ts: datetime = RUN_TS,
    seed: int = synthetic.DEFAULT_SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Generate a suppression list by sampling renters outside the planted cohort."""
    renters_df = synthetic.mark_planted_cohort(
        Tables(spark, data_dir)["renter_profiles"]
    )
    suppressions_df = synthetic.generate_suppressions(renters_df, run_ts, rate, seed)
    return _write(suppressions_df, schemas.SUPPRESSIONS, out_dir)


def generate_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = RUN_TS,
    seed: int = synthetic.DEFAULT_SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Generate a year of events for each renter, with extra searches for the planted cohort."""
    renters_df = synthetic.mark_planted_cohort(
        Tables(spark, data_dir)["renter_profiles"]
    )
    events_df = synthetic.generate_activity(renters_df, run_ts, seed=seed)
    return _write(events_df, schemas.ACTIVITY, out_dir)


def top_up_searches(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = RUN_TS,
    seed: int = synthetic.DEFAULT_SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Copy the activity table, adding the minimum searches needed to qualify the planted cohort.

    Returns only the added search events.
    """
    profiles_df, activity_df, _ = Tables(spark, data_dir).audience_inputs()
    renters_df = synthetic.mark_planted_cohort(profiles_df)
    new_searches_df = materialize(
        synthetic.generate_qualifying_searches(
            activity_df, renters_df, run_ts, seed=seed
        )
    )
    _write(
        activity_df.unionByName(new_searches_df, allowMissingColumns=True),
        schemas.ACTIVITY,
        out_dir,
    )
    return new_searches_df
