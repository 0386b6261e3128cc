"""Read and write tables as CSV directories, using the exports' timestamp and boolean formats.

Nulls are written as empty fields, so empty strings are read back as null. All other values
round-trip unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, initcap
from pyspark.sql.types import BooleanType, StructType

from porchlight.functions.times import TIME_FORMATS

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = 250_000) -> None:
    """Write ``df`` as CSV to a new directory, with a header in each file.

    Files are kept small because values may contain line breaks, and multiline CSV is not splittable.
    """
    bool_cols = [
        field.name for field in df.schema if isinstance(field.dataType, BooleanType)
    ]
    csv_df = df.withColumns(
        {name: initcap(col(name).cast("string")) for name in bool_cols}
    )
    writer = csv_df.write.options(
        **_CSV_OPTIONS, emptyValue="", timestampFormat=TIME_FORMATS["iso"]
    )
    writer.option("maxRecordsPerFile", rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_csv`, failing on a header mismatch or malformed record."""
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **strict_options).csv(path)


def csv_round_trip(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Write the ``schema`` columns of ``df`` to CSV and read them back."""
    write_csv(df.select(*schema.names), path)
    return read_csv(df.sparkSession, path, schema)
