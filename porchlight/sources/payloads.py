"""Read and write batch payloads as JSON Lines: one line per batch, partitioned by run date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from porchlight.operators.batching import PAYLOAD_JSON_OPTIONS
from porchlight.schemas import AUDIENCE, BIGINT, DATE, columns
from porchlight.sources.tables import date_partitioned_writer

PAYLOADS = columns(batch_no=BIGINT, recipients=ArrayType(AUDIENCE), run_date=DATE)


def write_payloads(payloads: DataFrame, path: str) -> None:
    """Write ``PAYLOADS`` rows to a new directory."""
    date_partitioned_writer(payloads, "run_date").options(**PAYLOAD_JSON_OPTIONS).json(
        path
    )


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read stored payloads, failing on any malformed line."""
    return (
        spark.read.schema(PAYLOADS)
        .options(**PAYLOAD_JSON_OPTIONS, mode="FAILFAST")
        .json(path)
    )
